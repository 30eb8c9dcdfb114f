"""Small hand-built questions and tags with the awkward cases the archive holds.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tagwise.sources.schemas import QUESTIONS_SCHEMA, TAGS_SCHEMA

UTC = dt.timezone.utc


def ts(y, m=1, d=1, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


# (Id, OwnerUserId, CreationDate, ClosedDate, Score, Title, Body)
QUESTION_ROWS = [
    (1, "10", ts(2012, 3, 1), "NA", -1, "Sort", "<p>a</p><p>b</p>"),
    (2, "11", ts(2013, 1, 1), None, 0, "Amp", "x &amp; y"),
    (3, "12", ts(2014, 12, 31, 23), "2012-01-01T00:00:00Z", 10, "Cmp", "a < b and c > d"),
    (4, "NA", ts(2015, 6, 1), "NA", 11, "Café", ""),
    (5, "13", ts(2016, 1, 1), "NA", 100, "Quote", 'say "hi", then\nleave'),
    (6, "14", ts(2010, 1, 1), "NA", 1, None, "x"),
    (7, "15", ts(2011, 1, 1), "NA", 101, "Bare", "x"),
    (8, "16", None, "", 3, "", "<b>bold</b>"),
    (3, "12", ts(2014, 12, 31, 23), "2012-01-01T00:00:00Z", 10, "Cmp", "a < b and c > d"),
    (9, "17", ts(2009, 5, 5), "NA", 2, "Null tags", "y"),
]

# (Id, Pos, Tag)
TAG_ROWS = [
    (1, 2, "list"),
    (1, 1, "python"),
    (2, 1, "c#"),
    (2, 2, ".net"),
    (3, 1, "java"),
    (3, 2, "java"),
    (3, 1, "java"),
    (4, 1, "php"),
    (5, 1, "ios"),
    (6, 1, "html"),
    (8, 1, "Python"),
    (8, 2, "python "),
    (9, 1, None),
    (99, 1, "python"),
]


def questions(spark):
    return spark.createDataFrame(QUESTION_ROWS, QUESTIONS_SCHEMA)


def tags(spark):
    return spark.createDataFrame(TAG_ROWS, TAGS_SCHEMA)
