"""What people do over time: author histories, cohorts, closing times, and tags that meet, rise and fall.

Rows are first reduced to totals per author and day, per tag and year, and so
on. Windows run over those totals, so an author or tag with a third of all rows
gives no task more work than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.labels import creation_year
from tagwise.operators.corpus import CLEAN_CORPUS_SQL, CLOSED_DATE_PATTERN
from tagwise.operators.quantiles import exact_quantiles
from tagwise.session import reliable

SECOND = 1_000_000
DAY = 86_400 * SECOND


def has_account(owner: str = "OwnerUserId") -> Column:
    """True for rows that name an account; deleted ones are null or ``NA``."""
    return F.coalesce(F.col(owner) != "NA", F.lit(False))


def author_history(corpus: DataFrame) -> DataFrame:
    """What was known of each question's author and time when it was asked.

    Earlier questions are those of the same account with a strictly earlier
    time: their number, their mean score, and the days since the last of them.
    ``hour`` and ``weekday`` (1 is Monday) are in UTC. Questions without an
    account or a time have no earlier ones and are none for others.
    """
    micros = F.unix_micros("CreationDate")
    day = F.floor(micros / F.lit(DAY)).cast("long")
    rows = corpus.select("Id", F.when(has_account() & micros.isNotNull(), F.col("OwnerUserId")).alias("owner"), "Score", micros.alias("at"), day.alias("day"))
    known = rows.filter("owner is not null")

    days_before = Window.partitionBy("owner").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = known.groupBy("owner", "day").agg(F.count("*").alias("n"), F.sum("Score").alias("s"), F.max("at").alias("last"))
    daily = daily.select("owner", "day", *(f(c).over(days_before).alias(f"{c}_before") for f, c in ((F.sum, "n"), (F.sum, "s"), (F.max, "last"))))

    # A day's earlier moments; equal times don't count.
    same_day = Window.partitionBy("owner", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    today = known.select("*", F.count("*").over(same_day).alias("n"), F.sum("Score").over(same_day).alias("s"), F.max("at").over(same_day).alias("last"))
    both = today.join(daily, ["owner", "day"])
    count = F.col("n") + F.coalesce("n_before", F.lit(0))
    total = F.coalesce("s", F.lit(0)) + F.coalesce("s_before", F.lit(0))
    found = both.select("Id", "at", "day", count.alias("earlier"), total.alias("total"), F.coalesce("last", "last_before").alias("last"))
    others = rows.filter("owner is null").select("Id", "at", "day", F.lit(0).alias("earlier"), F.lit(0).alias("total"), F.lit(None).cast("long").alias("last"))
    return found.union(others).select(
        "Id",
        F.col("earlier").cast("long").alias("earlier_questions"),
        F.when(F.col("earlier") > 0, F.col("total") / F.col("earlier")).cast("double").alias("earlier_avg_score"),
        ((F.col("at") - F.col("last")) / F.lit(float(DAY))).alias("days_since_previous"),
        F.floor((F.col("at") - F.col("day") * DAY) / F.lit(3600 * SECOND)).cast("int").alias("hour"),
        # The epoch began on a Thursday.
        (F.pmod(F.col("day") + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
    )


def asker_cohorts(questions: DataFrame) -> DataFrame:
    """Of the accounts that first asked in a year, how many asked in each year, and how often.

    Repeated rows of a question count once; questions without an account or a
    time are left out.
    """
    year = creation_year("CreationDate")
    rows = questions.filter(has_account() & F.col("CreationDate").isNotNull()).select("Id", "OwnerUserId", year.alias("year")).distinct()
    active = rows.groupBy("OwnerUserId", "year").agg(F.count("*").alias("n"))
    active = active.withColumn("cohort_year", F.min("year").over(Window.partitionBy("OwnerUserId")))
    cells = active.groupBy("cohort_year", "year").agg(F.count("*").alias("accounts"), F.sum("n").alias("questions"))
    # Everyone in a cohort asked in its first year.
    return cells.withColumn("share", F.col("accounts") / F.max("accounts").over(Window.partitionBy("cohort_year")))


def time_to_close(corpus: DataFrame) -> DataFrame:
    """Per year of asking: closed questions, and the median and 90th percentile of the days that they stayed open.

    Closing times that are not written ``YYYY-MM-DDTHH:MM:SSZ`` are left out;
    questions closed before they were asked count with negative days.
    """
    closed = F.when(F.col("ClosedDate").rlike(CLOSED_DATE_PATTERN), F.try_to_timestamp("ClosedDate", F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    rows = corpus.select(creation_year("CreationDate").alias("year"), (F.unix_micros(closed) - F.unix_micros("CreationDate")).alias("open"))
    rows = reliable(rows.filter("open is not null"))
    quantiles = exact_quantiles(rows, "year", "open", (50, 90), (DAY, SECOND, 1))
    days = lambda p: (F.max(F.when(F.col("percent") == p, F.col("open"))) / F.lit(float(DAY))).alias
    wide = quantiles.groupBy("year").agg(days(50)("median_days"), days(90)("p90_days"))
    return rows.groupBy("year").agg(F.count("*").alias("closed")).join(wide, "year")


def _tag_sets(corpus: DataFrame, *columns: Column | str) -> DataFrame:
    return corpus.select(*columns, F.sort_array(F.array_distinct("tag_list")).alias("tags"))


def tag_pairs(corpus: DataFrame) -> DataFrame:
    """How many questions have both of two tags, and how much more that is than chance would give (``lift``)."""
    sets = reliable(_tag_sets(corpus))
    total = sets.count()
    tags = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    later = lambda x, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))
    pairs = sets.select(F.inline(F.flatten(F.transform("tags", later)))).groupBy("tag_a", "tag_b").agg(F.count("*").alias("questions"))
    named = lambda side: tags.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"n_{side}"))
    lift = F.col("questions") * total / (F.col("n_a") * F.col("n_b"))
    return pairs.join(named("a"), "tag_a").join(named("b"), "tag_b").select("tag_a", "tag_b", "questions", lift.alias("lift"))


def tag_ranks_by_year(corpus: DataFrame) -> DataFrame:
    """Every tag's questions, share and rank in each year, and its rank in the year before.

    A tag counts once for a question. The share is of all questions of the
    year, untagged ones included; ties in rank fall by tag.
    """
    sets = reliable(_tag_sets(corpus, creation_year("CreationDate").alias("year")).filter("year is not null"))
    years = sets.groupBy("year").agg(F.count("*").alias("n"))
    counts = sets.select("year", F.explode("tags").alias("tag")).groupBy("year", "tag").agg(F.count("*").alias("count"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("year").orderBy(F.col("count").desc(), "tag")))
    earlier = Window.partitionBy("tag").orderBy("year").rangeBetween(-1, -1)
    ranked = ranked.withColumn("previous_rank", F.max("rank").over(earlier))
    return ranked.join(years, "year").select("year", "tag", "count", (F.col("count") / F.col("n")).alias("share"), "rank", "previous_rank")


# --- Reference SQL (DuckDB dialect) over the raw ``questions`` and ``tags`` views.

_CORPUS = f"WITH corpus AS ({CLEAN_CORPUS_SQL})"
_YEAR = "CAST(year(timezone('UTC', CreationDate)) AS INTEGER)"

# Number, mean score and distance of the author's earlier questions.
AUTHOR_HISTORY_SQL = f"""{_CORPUS}
SELECT c.Id, count(e.Id) AS earlier_questions, avg(e.Score) AS earlier_avg_score,
       (epoch_us(any_value(c.CreationDate)) - max(epoch_us(e.CreationDate))) / 86400000000.0::DOUBLE AS days_since_previous,
       CAST(hour(timezone('UTC', any_value(c.CreationDate))) AS INTEGER) AS hour,
       CAST(isodow(timezone('UTC', any_value(c.CreationDate))) AS INTEGER) AS weekday
FROM corpus c LEFT JOIN corpus e
  ON e.OwnerUserId = c.OwnerUserId AND c.OwnerUserId <> 'NA' AND e.CreationDate < c.CreationDate
GROUP BY c.Id
"""

# Accounts and questions per year, by the year of the account's first question.
ASKER_COHORTS_SQL = f"""
WITH q AS (SELECT DISTINCT Id, OwnerUserId, {_YEAR} AS year FROM questions
           WHERE CreationDate IS NOT NULL AND OwnerUserId IS NOT NULL AND OwnerUserId <> 'NA'),
first AS (SELECT OwnerUserId, min(year) AS cohort_year FROM q GROUP BY 1),
size AS (SELECT cohort_year, count(*) AS n FROM first GROUP BY 1)
SELECT cohort_year, year, count(DISTINCT OwnerUserId) AS accounts, count(*) AS questions,
       count(DISTINCT OwnerUserId) / any_value(n) AS share
FROM q JOIN first USING (OwnerUserId) JOIN size USING (cohort_year) GROUP BY 1, 2
"""

# Days that closed questions stayed open.
TIME_TO_CLOSE_SQL = rf"""{_CORPUS},
open AS (SELECT {_YEAR} AS year, (epoch_us(try_strptime(ClosedDate, '%Y-%m-%dT%H:%M:%SZ')) - epoch_us(CreationDate)) / 86400000000.0::DOUBLE AS days
         FROM corpus WHERE CreationDate IS NOT NULL AND regexp_full_match(ClosedDate, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z'))
SELECT year, count(*) AS closed, quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM open WHERE days IS NOT NULL GROUP BY year
"""

# Questions that have both of two tags.
TAG_PAIRS_SQL = f"""{_CORPUS},
t AS (SELECT DISTINCT Id, unnest(tag_list) AS tag FROM corpus),
n AS (SELECT tag, count(*) AS n FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions FROM t a JOIN t b ON a.Id = b.Id AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, questions, questions * (SELECT count(*) FROM corpus) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.tag = tag_a JOIN n b ON b.tag = tag_b
"""

# Tags ranked within each year.
TAG_RANKS_BY_YEAR_SQL = f"""{_CORPUS},
y AS (SELECT {_YEAR} AS year, tag_list FROM corpus WHERE CreationDate IS NOT NULL),
t AS (SELECT year, unnest(list_distinct(tag_list)) AS tag FROM y),
r AS (SELECT year, tag, count(*) AS count, CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, tag) AS INTEGER) AS rank FROM t GROUP BY 1, 2)
SELECT r.year, r.tag, r.count, r.count / (SELECT count(*) FROM y WHERE y.year = r.year) AS share, r.rank, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.tag = r.tag AND b.year = r.year - 1
"""
