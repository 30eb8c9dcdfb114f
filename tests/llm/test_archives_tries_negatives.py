"""Web archives, prefix tries and hard negatives against brute force on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwise.llm import hard_negatives, prefix_trie, warc
from tagwise.session import work_dir

PAGES = [
    (1, "http://a.org/1", "<p>one</p>"),
    (2, "http://a.org/2", "<p>one</p>"),
    (3, None, "<p>one</p>"),
    (4, "http://a.org/4\r\nX-Header: no", None),
    (5, "http://a.org/5", ""),
    (6, "http://a.org/6", "WARC/1.0\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nnot a record\r\n\r\n"),
    (7, "http://a.org/7", "é🙂\n" * 200_000),
    (None, "http://a.org/0", "<p>one</p>"),
    (8, "http://a.org/8", "same row"),
    (8, "http://a.org/8", "same row"),
]


@pytest.mark.parametrize("least", [0, 9])
def test_archives_hold_each_payload_once(spark, least):
    df = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, digest string, k int").repartition(3)
    path = work_dir(spark, "archive")
    records = warc.read_archives(spark, path, warc.write_archives(df, path, least_bytes=least))
    copies = defaultdict(list)
    for i, _, html in PAGES:
        copies[html or ""].append(-1 if i is None else i)
    want = Counter()
    for i, _, html in PAGES:
        data, last = (html or "").encode(), max(copies[html or ""])
        kept = len(data) < least or i == last
        want[i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if kept else "revisit", None if kept else last, html or ""] += 1
    got = warc.resolve_revisits(records, "payload_bytes", "payload").collect()
    assert Counter((r["id"], r["payload_bytes"], r["digest"], r["type"], r["original_id"], bytes(r["payload"]).decode()) for r in got) == want
    assert {r["url"] for r in got if r["id"] in (3, 4)} == {None, "http://a.org/4 X-Header: no"}
    stored = sum(r["payload_bytes"] for r in records.filter("type = 'response'").collect())
    assert least or stored == sum(len(x.encode()) * (2 if x == "same row" else 1) for x in copies)


def test_archives_of_other_writers(spark):
    # Records made up for this test.
    record = lambda kind, more, body: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{more}>\r\nContent-Type: application/http\r\ncontent-length: {len(body)}\r\n\r\n{body}"
    path = work_dir(spark, "foreign")
    rows = [(record("request", "q", "GET / HTTP/1.1\r\n\r\n"),), (record("response", "r", "HTTP/1.1 200 OK\r\nServer: x\r\n\r\na\r\n\r\nb"),)]
    spark.createDataFrame(rows, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    assert [(r["record_id"], bytes(r["payload"])) for r in warc.read_archives(spark, path).collect()] == [("<urn:r>", b"a\r\n\r\nb")]
    spark.createDataFrame([(record("response", "r", "HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\nx"),)], "value string").write.mode("append").option("lineSep", "\r\n\r\n").text(path)
    with pytest.raises(Exception, match="mark of a new record"):
        warc.read_archives(spark, path).collect()


def test_empty_archive(spark):
    path = work_dir(spark, "archive")
    archive = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path, archive).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (5000, 2)).astype(np.uint64)
    keys[2500:, 0] = keys[:2500, 0]
    table = prefix_trie.SlotTable(np.concatenate((keys, keys[::3])))
    assert sorted(table.slots(keys).tolist()) == list(range(5000))
    assert (table.digests[table.slots(keys)] == keys).all() and (table.slots(keys + np.uint64(1)) == -1).all()


def brute_trie(turns, ids):
    """Nodes by their sequence of (role, text)."""
    talks = {c: tuple((r or "", x or "") for _, r, x in sorted(turns[c], key=lambda t: (t[0] is not None, t[0] or 0))) for c in ids}
    members = defaultdict(list)
    for c, t in talks.items():
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, m in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += n not in children
            saved[n[:d]] += (len(m) - 1) * len(n[-1][1]) if n else 0
    ends = lambda n: hashlib.sha256(",".join(str(c) for c in sorted(members[n]) if talks[c] == n).encode()).hexdigest()
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], ends(n)) for n, m in members.items())


def test_trie_of_conversations(spark, monkeypatch):
    # Turns made up for this test.
    monkeypatch.setattr(prefix_trie, "ENDS", 7)
    r, turns = random.Random(2), defaultdict(list)
    for c in range(-20, 200):
        turns[c] = [(i or None, r.choice(["user", "bot", None]), r.choice(["é", "a b", None, ""])) for i in range(r.randint(1, 5))]
    for c in range(200, 260):
        turns[c] = list(turns[3])
    turns[300] = [(i, "user", "x" * (i % 3)) for i in range(120)]
    rows = [(c, *t, "z", 0) for c, ts in turns.items() for t in ts]
    r.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "no id", "z", 0)], "conv_id long, turn long, role string, text string, a string, n int")
    ids = spark.createDataFrame([(c,) for c in [*range(-20, 200), 400, 401, 401, None]], "conv_id long")
    got = prefix_trie.prefix_trie(df, conversations=ids)
    for c in (400, 401):
        turns[c] = []
    assert Counter(map(tuple, got.collect())) == brute_trie(turns, list(turns))
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0


def test_turns_of_equal_order_have_one_result(spark):
    rows = [(1, 5, "user", x) for x in "abcdef"]
    trie = lambda some: sorted(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(some, "conv_id long, turn long, role string, text string")).collect()))
    assert trie(rows) == trie(rows[::-1]) and len(trie(rows)) == 7


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((8, 12))
    vectors = (centres[rng.integers(0, 8, 1500)] + 0.3 * rng.standard_normal((1500, 12))) * rng.uniform(0, 3, (1500, 1))
    vectors[40:60], vectors[70:75] = vectors[40], 0
    rows = [(i, v.tolist(), str(i % 7 % 3)) for i, v in enumerate(vectors)]
    rows += [(1501, [1.0, 2.0], "0"), (1502, [], "1"), (1503, [1.0] * 20, "2"), (1504, [0.5] * 12, "alone"), (1540, [0.5] * 12, "one")]
    odd = [(1520, None, "0"), (None, [1.0] * 12, "0"), (1521, [1.0] * 12, None), (1522, [None] * 12, "1"), (1523, [math.nan] * 12, "1"), (1524, [math.inf] * 12, "1")]
    df = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, embedding array<double>, label string, cell int, v int")
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = Counter()
    for i, v, label in whole:
        if i % 20 == 0:
            ranked = sorted(((product(v, w), -j, m) for j, w, m in whole if j != i), reverse=True)
            for score, p, _ in [x for x in ranked if x[2] == label][:5]:
                near = [x for x in ranked if x[2] != label and 30 * score <= 100 * x[0] <= 90 * score]
                want.update((i, -p, k + 1, -x[1], score, x[0]) for k, x in enumerate(near[:10]))
    anchor = F.col("vec_id") % 20 == 0
    assert Counter(map(tuple, hard_negatives.mine(df, anchor).collect())) == want and len(want) > 1000
    assert hard_negatives.mine(df.limit(0), anchor).count() == 0 and hard_negatives.mine(df, F.lit(False)).count() == 0
    doubled = spark.createDataFrame([(1, [1.0], "a"), (1, [2.0], "a"), (2, [3.0], "a"), (3, [1.5], "b")], "vec_id long, embedding array<double>, label string")
    assert [tuple(r) for r in hard_negatives.mine(doubled, F.col("vec_id") == 1).collect()] == [(1, 2, 1, 3, 256 * 768, 256 * 384)]


def test_bounds_hold_and_exclude_pairs():
    rng = np.random.default_rng(6)
    centres = 1000 * rng.standard_normal((20, 16))
    vectors = (centres[rng.integers(0, 20, 2000)] + 100 * rng.standard_normal((2000, 16))).astype(np.int64)
    references = centres / np.linalg.norm(centres, axis=1)[:, None]
    norms, to_all = hard_negatives.angles(vectors, references)
    cells = to_all.argmin(axis=1)
    low, high = hard_negatives.score_bounds(norms[:50], to_all[:50], norms, cells, to_all[np.arange(2000), cells])
    scores = vectors[:50] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < 0.8 * np.sort(scores, axis=1)[:, -10][:, None]).mean() > 0.5
