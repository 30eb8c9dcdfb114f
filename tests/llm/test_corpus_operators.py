"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagwise.llm import bpe, line_dedup, mixture, near_dedup, page_text, passage_dedup, quality, token_records, vector_search
from tagwise.llm.common import WordHasher, bounded, maybe_among, window_hashes
from tagwise.llm.fingerprints import PARAGRAPH, fingerprint, likeness, paragraph_digests
from tagwise.llm.tokens import WordwiseEncoder, byte_letters
from tagwise.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int = 3) -> list[tuple]:
    """Documents with shared passages and lines, copies, nulls, an empty text, a repeated row and a very long word."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 7))) for _ in range(400)]
    run = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, line = run(40), "A line that many documents share, " + run(5)
    rows = []
    for i in range(60):
        parts = [run(r.randint(0, 60)) for _ in range(3)]
        if i % 7 == 0:
            parts.insert(1, passage)
        if i % 5 == 0:
            parts.insert(r.randint(0, 2), line.upper() + "\t" if i % 2 else line)
        rows.append((i, "\n".join(parts), f"s{i % 4}"))
    base = run(200).split()
    for i in range(60, 66):
        base[i] = "changed"
        rows.append((i, " ".join(base), "s1"))
    rows += [(66, None, None), (67, "", "s2"), (None, rows[3][1], None), (None, None, "s1"), rows[4], (68, rows[4][1], "s0"), (69, "x" * 300_000, "s3"), (70, " \n\t\n ", "s3")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns beside the needed ones bear names that the operators use inside."""
    return spark.createDataFrame([(*r, 1, "b") for r in rows], "doc_id long, text string, source string, k int, t string").repartition(5).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def number(doc_id) -> int:
    return -1 if doc_id is None else doc_id


def by_row(result, *columns):
    return Counter((number(r["doc_id"]), *(r[c] for c in columns)) for r in result.collect())


def test_window_hashes_tell_word_runs_apart():
    hasher = WordHasher()
    data = ("ab c ab c d " * 3 + "é" * 600_000 + " ab c").encode()
    starts, ends, words = hasher.words(data)
    spelled = [data[a:b] for a, b in zip(starts, ends)]
    assert spelled == data.split()
    for n in (1, 2, 3, 5, 13):
        runs = [tuple(spelled[i : i + n]) for i in range(len(spelled) - n + 1)]
        assert len(set(runs)) == len(set(window_hashes(words, n).tolist())) == len(set(zip(runs, window_hashes(words, n).tolist())))


def test_batches_are_cut_by_rows_and_bytes():
    sizes = [1, 0, 50, 2, 2, 2, 0, 9, 1, 1]
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n if n else None for n in sizes])], ["text"])
    parts = [[len(t or "") for t in b.column("text").to_pylist()] for b in bounded(batch, "text", 3, 10)]
    assert parts == [[1, 0], [50], [2, 2, 2], [0, 9, 1], [1]]
    assert list(bounded(batch.slice(0, 0), "text", 3)) == []


def test_common_lines_go_except_in_the_last_document(docs, rows, empty):
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(i))
    want = Counter()
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or number(i) == max(holders[key(x)])]
        want[number(i), len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.drop_common_lines(docs)
    assert by_row(got, "n_lines", "n_dropped", "text") == want
    assert sum(n[2] for n in want) > 5 and got.columns[:5] == docs.columns
    assert line_dedup.drop_common_lines(empty).count() == 0


@pytest.mark.parametrize("length", [3, 13, 24])
def test_repeated_passages_go_from_later_documents(docs, rows, length):
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: number(r[0])):
        words = WORD.findall(text or "")
        for j in range(len(words) - length + 1):
            first.setdefault(tuple(words[j : j + length]), number(i))
    want = Counter()
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        gone = {j + d for j in range(len(words) - length + 1) if first[tuple(words[j : j + length])] < number(i) for d in range(length)}
        want[number(i), len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert by_row(passage_dedup.remove_repeated_passages(docs, length=length), "n_words", "n_removed", "text") == want


def test_near_duplicates_share_a_group(docs, rows, empty):
    def bag(text):
        words = WORD.findall(text or "")
        return Counter(tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))) if words else Counter()

    bags, parent = [bag(t) for _, t, _ in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            alike = (rows[a][1] or "") == (rows[b][1] or "") or (bags[a] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total())
            if alike:
                old, new = parent[a], parent[b]
                parent = [new if p == old else p for p in parent]
    members = defaultdict(list)
    for i, p in enumerate(parent):
        members[p].append(number(rows[i][0]))
    want = Counter((number(rows[i][0]), min(members[p]), len(members[p])) for i, p in enumerate(parent))
    got = near_dedup.near_duplicate_groups(docs).collect()
    assert Counter((number(r["doc_id"]), number(r["group_id"]), r["group_size"]) for r in got) == want
    assert near_dedup.one_of_each_group(docs).count() == len(members)
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_variants_far_from_every_centre_are_linked(spark):
    r = random.Random(8)
    family = [[f"w{i}" for i in range(150)]]
    for i in range(500):
        variant = list(r.choice(family))
        for at in r.sample(range(0, 150, 5), 3):
            variant[at] = f"v{i}"
        family.append(variant)
    runs = [{tuple(v[j : j + 5]) for j in range(146)} for v in family]
    group = list(range(len(family)))
    for a in range(len(family)):
        for b in range(a):
            shared = len(runs[a] & runs[b])
            if group[a] != group[b] and shared >= 0.8 * (292 - shared):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: group.index(g) for g in group}
    df = spark.createDataFrame([(i, " ".join(v)) for i, v in enumerate(family)], "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(df).collect()}
    assert got == {i: smallest[g] for i, g in enumerate(group)}


def test_documents_without_relatives_are_not_shuffled(spark):
    r = random.Random(8)
    texts = [" ".join(str(r.random()) for _ in range(40)) for _ in range(90)]
    rows = [*enumerate(texts), (90, texts[3]), (91, texts[4] + " more"), (5, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6).withColumn("home", F.spark_partition_id()).cache()
    kept = near_dedup.one_of_each_group(docs).select("doc_id", "home", F.spark_partition_id().alias("now")).collect()
    assert sorted(k["doc_id"] for k in kept) == list(range(90))
    assert all(k["home"] == k["now"] for k in kept if k["doc_id"] not in (3, 4, 5))


def test_marks_find_every_hash_and_few_others(spark):
    docs = spark.range(20_000).select("id", F.xxhash64("id").alias("slot"))
    marked = maybe_among(docs, "slot", docs.filter("id % 100 = 7").select("slot"), "maybe")
    found = {r["id"] for r in marked.filter("maybe").collect()}
    assert marked.columns == ["id", "slot", "maybe"] and marked.count() == 20_000
    assert found >= set(range(7, 20_000, 100)) and len(found) < 220


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 901, dtype=np.uint64) * np.uint64(7919), np.arange(101, 1001, dtype=np.uint64) * np.uint64(7919)
    same = (np.equal(*near_dedup.signatures([a, b], 2000))).mean()
    assert abs(same - near_dedup.similarity(a, b)) < 0.05 and near_dedup.similarity(a, b) == 0.8


def test_mix_meets_its_targets(spark, empty):
    r = random.Random(1)
    docs = [(i, " ".join("w" * r.randint(1, 40)), r.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(3000)]
    df = spark.createDataFrame([*docs, (None, None, "a"), (1, "", "d")], "doc_id long, text string, source string")
    sizes = df.select("doc_id", "source", mixture.word_count("text").alias("size")).cache()
    sources = mixture.capped_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = {r["source"]: (r["source_size"], r["target"]) for r in sources.collect()}
    total = sum(s for s, _ in targets.values())
    assert abs(sum(t for _, t in targets.values()) - 1.5 * total) < 1e-6 * total and all(t <= 2 * s + 1e-6 for s, t in targets.values())
    taken = mixture.mix(sizes, sources, sizes)
    assert taken.agg(F.max("copies")).first()[0] <= 2
    for row in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect():
        assert abs(row["n"] - targets[row["source"]][1]) <= 40
    assert sorted(map(str, taken.collect())) == sorted(map(str, mixture.mix(sizes.repartition(7), sources, sizes).collect()))
    assert mixture.mixed_documents(df).columns == df.columns
    assert mixture.mixed_documents(empty).count() == 0


def test_priors_tilt_the_mix(spark):
    df = spark.createDataFrame([(i, "a", 10, 4.0 if i % 2 else 1.0) for i in range(2000)], "doc_id long, source string, size long, wish double")
    taken = mixture.mix(df, spark.createDataFrame([("a", 15_000.0)], "source string, target double"), df, prior="wish")
    odd, even = (taken.filter(F.col("doc_id") % 2 == i).agg(F.sum(F.col("copies") * F.col("size"))).first()[0] for i in (1, 0))
    assert abs(odd + even - 15_000) <= 10 and odd > 2 * even


def test_encoding_equals_the_library_and_round_trips(docs, rows, tokenizer, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    got = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    for r in got:
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and r["decoded"] == library.decode(want, skip_special_tokens=False)
    assert len(got) == len(rows) and bpe.encode(empty, tokenizer).count() == 0


def test_transducer_on_random_bytes_and_pieces(tokenizer):
    from tokenizers import Tokenizer

    library, table, r = Tokenizer.from_file(tokenizer), bpe.MergeTable(tokenizer), random.Random(5)
    encoder, decoder = bpe.transducing_encoder(table), bpe.Decoder(table)
    parts = ["a", "th", "ing", " ", "  ", "\n", "é", "日本", "🙂", "12", "!", "--", "<|endoftext|>", "'s", "\x00", "\x1c"]
    for _ in range(500):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        ids = [r.randrange(50_257) for _ in range(20)]
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)
    letters, long = {b: c for c, b in byte_letters().items()}, "".join(r.choice("etaoinsh") for _ in range(5000))
    machine = bpe.Transducer(table)
    out = [t for at in range(0, 5000, 37) for t in machine.feed(long[at : at + 37].encode())]
    assert len(machine._held) <= 8 * (table.lookahead + 1)
    assert out + machine.finish() == [t.id for t in library.model.tokenize("".join(letters[b] for b in long.encode()))]


def test_encoder_works_out_each_situation_once(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    library, table = Tokenizer.from_file(tokenizer), bpe.MergeTable(tokenizer)
    encoder, ids = bpe.transducing_encoder(table), lambda text: np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    encoder.encode("a " + "xq" * 40)
    with monkeypatch.context() as patch:
        patch.setattr(table, "stand_together", lambda *_: pytest.fail("worked out again"))
        assert encoder.encode("a " + "xq" * 60) == ids("a " + "xq" * 60)
    # With room for few states, they are forgotten in the middle of words.
    monkeypatch.setattr(bpe, "STATES", 7)
    for text in ("remembered and forgotten wörds", "unbelievable " * 3 + "mis" * 300):
        assert encoder.encode(text) == ids(text)
    assert len(table._states) <= 7


def test_words_are_encoded_once_with_or_without_a_mark():
    asked = []
    encoder = WordwiseEncoder(lambda piece: asked.append(piece) or piece.encode(), str.encode, None)
    for text in ("so tree, tree. tree größe größe! 5, a.b x.\n", "loose  tree \t so größe\u2003 tree,", ", . größe?"):
        assert encoder.encode(text) == text.encode()
    encoder = WordwiseEncoder(lambda piece: asked.append(piece) or piece.encode(), str.encode, None)
    asked.clear()
    encoder.encode("so tree, tree. tree größe! größe")
    assert asked.count(" tree") == asked.count(" größe") == 1


def test_common_words_stay_known_when_others_are_forgotten():
    asked = []
    encoder = WordwiseEncoder(lambda piece: asked.append(piece) or piece.encode(), str.encode, None, most=40)
    for i in range(50):
        text = f"so tree {' '.join('xyz'[i % 3] * j for j in range(i + 1, i + 9))} tree&& tree\n"
        assert encoder.encode(text) == text.encode()
        assert len(encoder._pieces) <= 40
    assert asked.count(" tree") == 1


def test_token_records_round_trip(spark, docs, rows, tokenizer):
    from tokenizers import Tokenizer

    library, path = Tokenizer.from_file(tokenizer), work_dir(spark, "records")
    token_records.write_records(docs, path, tokenizer)
    index, at = token_records.write_index(spark, path).orderBy("start").collect(), 0
    assert [number(r["doc_id"]) for r in index] == sorted(number(i) for i, _, _ in rows)
    spelled = Counter()
    for r in index:
        assert r["start"] == at
        at += r["n_tokens"]
        with open(os.path.join(path.removeprefix("file:"), "records", r["file"]), "rb") as f:
            k, ids = token_records.read_at(f, r["offset"], r["length"])
        assert len(ids) == r["n_tokens"] and ids[-1] == 0
        spelled[r["doc_id"], library.decode(ids[:-1].tolist(), skip_special_tokens=False)] += 1
    assert spelled == Counter((i, t or "") for i, t, _ in rows)
    record = token_records.frame(b"12345678") + token_records.END
    for i in range(len(record)):
        with pytest.raises(ValueError):
            list(token_records.frames(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :]))


def test_main_text_of_pages(spark):
    # Pages made up for this test.
    frame = "<div>Home News Sport Weather Travel Culture Food Shop Account Help</div>{}<div>All rights reserved by the owner of this fine site 2020</div>"
    pages = [
        (1, "http://a.org/1", "<nav>Menu</nav><article><h1>T&eacute;st</h1><p>One <b>bo</b>ld\n &amp; two<p class='ad'>Buy</p><br>three<aside>x</aside></article><footer>f</footer>", "Tést One bold & two three"),
        (2, "http://a.org/2", "<main><p>Kept<script>var a='</p>';</script></p><div class='comments'><article>No</article></div><!-- no --></main>", "Kept"),
        (3, "http://b.org/3", frame.format("<p>Only here: a first story about boats.</p>"), "Only here: a first story about boats."),
        (4, "http://b.org/4", frame.format("<p>Another page tells of trains.</p>"), "Another page tells of trains."),
        (5, None, None, ""),
        (6, "http://c.org", "", ""),
        (7, "http://c.org", "<article><p>cut off", "cut off"),
        (7, "http://c.org", "<article><p>cut off", "cut off"),
    ]
    df = spark.createDataFrame([p[:3] + ("h",) for p in pages], "page_id long, url string, html string, host string")
    got = page_text.main_text(df)
    assert Counter((r["page_id"], r["text"]) for r in got.collect()) == Counter((p[0], p[3]) for p in pages)
    assert page_text.main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content has-sidebar'><article>Kept</article></div>",
        "<article class='post comments-open'>Kept</article>",
        "<form action='/'><input name='q'><div>Kept</div></form>",
        "<p>Home</p><form><main>Kept<div class='comments'><article>No</article></div></main></form>",
        "<p>Home</p><div class='widget'><article class='share'>Kept</article></div>",
        "<div class='comments'><article>Kept</article></div>",
        "<div>Kept</div><div class='comments'><article>No</article></div>",
    ],
)
def test_wrappers_of_an_article_are_no_asides(html):
    assert page_text.blocks(html)[1] == ["Kept"]


def test_an_article_keeps_its_own_parts():
    # A page made up for this test.
    html = """<header>Site</header><article><header><h1>Headline</h1></header><p>Pick a <label>colour</label>.</p>
    <section id='discussion'>What it means</section><form>Your mail <input name='m'></form><nav>Next</nav><div class='comments'>First!</div></article>"""
    assert page_text.blocks(html)[1] == ["Headline", "Pick a colour.", "What it means"]


def test_frames_of_unmarked_pages_equal_brute_force(spark):
    # Pages made up for this test.
    r = random.Random(2)
    new = lambda n: [f"x{r.getrandbits(60)}" for _ in range(n)]
    passages, menu, notice, story = [new(r.randint(6, 12)) for _ in range(9)], new(20), new(12), new(80)
    # Host a mixes passages; b has copies and near copies of a story; c is large and few of its pages have a notice.
    pages = [("a", i, [w for x in r.sample(passages, 4) for w in x] + new(60)) for i in range(12)]
    pages += [("b", i, menu + new(60)) for i in range(6)] + [("b", 6 + i // 2, menu + story[:40] + [f"edit{i // 2}"] + story[41:]) for i in range(12)]
    pages += [("c", i, new(15) + (notice if i % 500 == 0 else []) + new(15)) for i in range(4500)]
    holders = defaultdict(set)
    for host, i, words in pages:
        for j in range(len(words) - 7):
            holders[host, tuple(words[j : j + 8])].add("story" if story[0] in words else i)
    want = Counter()
    for host, i, words in pages:
        gone = {j + d for j in range(len(words) - 7) if len(holders[host, tuple(words[j : j + 8])]) >= page_text.MANY for d in range(8)}
        want[host, i, " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    df = spark.createDataFrame([(h, i, f"http://{h}.org/{i}", f"<div>{' '.join(w)}</div>") for h, i, w in pages], "p string, g int, url string, html string")
    got = Counter((x["p"], x["g"], x["text"]) for x in page_text.main_text(df).collect())
    assert got == want


def test_quality_on_held_out_documents(spark):
    r = random.Random(4)
    good = lambda: " ".join(r.choice(["river", "stone", "Light", "of", "the", "morning."]) for _ in range(r.randint(5, 80)))
    bad = lambda: " ".join(r.choice(["BUY!!", "$$$", "win###", "NOW!!"]) for _ in range(r.randint(5, 80)))
    rows = [(i, good() if i % 4 else bad(), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (600, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[::3]] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).filter(quality.held_out("doc_id")).collect()}
    right = [(scored[i] >= 0.5) == q for i, _, q in rows if i in scored]
    assert len(right) > 150 and np.mean(right) > 0.95
    assert quality.score_quality(docs, labels.limit(0)).filter("score = 0.5").count() == 602


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    vectors[100:140] = vectors[100]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (None, [1.0] * 16), (5080, [None] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest(df, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 3000, 20):
        score = vectors @ vectors[q]
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-round(score[i], 9), i))[:20]
        assert len(got[q]) == 20 and [x for x in got[q]] == sorted(got[q], key=lambda x: (-x[1], x[0]))
        hits += len(set(best) & {i for i, _ in got[q]})
    assert set(got) == set(range(0, 3000, 20)) and hits / 20 / 150 >= 0.9
    assert vector_search.nearest(df.limit(0), F.lit(True)).count() == 0


def test_fingerprints_recover_all_differences(docs, rows):
    find = lambda text: set(re.findall(PARAGRAPH, text or ""))
    other = rows[0][1] + "\n" + rows[7][1]
    pairs = docs.select("doc_id", "text", paragraph_digests("text").alias("a"), paragraph_digests(F.lit(other)).alias("b"))
    found = defaultdict(set)
    for r in pairs.select("text", fingerprint("a").alias("f"), likeness("a", "b").alias("n"), likeness("a", "a").alias("same")).collect():
        a, b = find(r["text"]), find(other)
        assert r["n"] == pytest.approx(len(a & b) / len(a | b)) and r["same"] == 1
        found[r["text"] or ""].add(r["f"])
    assert all(len(f) == 1 for f in found.values())
