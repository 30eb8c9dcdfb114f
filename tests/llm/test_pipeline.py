"""The stages from documents to tokens, on odd rows."""

import random

import corpus_pipeline

from tagwise.session import work_dir


def test_all_stages_take_odd_rows(spark):
    # Texts made up for this test.
    r = random.Random(6)
    good = lambda n: " ".join(r.choice(["river", "stone", "Light", "of", "the", "morning."]) + r.choice(["", "s", "ly"]) for _ in range(n))
    bad = lambda n: " ".join(r.choice(["BUY!!", "$$$", "win###", "NOW!!"]) for _ in range(n))
    texts = [good(60) if i % 2 else bad(60) for i in range(200)]
    copied, long = good(80), good(60_000)
    rows = [(i, t, "ab"[i % 3 == 0]) for i, t in enumerate(texts)]
    rows += [(300, copied, "a"), (301, copied, "b"), (301, copied, "b"), (302, long, None), (303, None, "a"), (304, "", None), (None, good(50), "a")]
    path = work_dir(spark, "odd-corpus")
    docs = spark.createDataFrame([(i, t, "en", s, len(t or ""), 1) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long, k int")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")

    kept = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, path)
        assert kept.columns == docs.columns
    tokens = corpus_pipeline.run(spark, path).collect()
    assert tokens and all(t["exact"] and len(t["ids"]) == 4 * t["n_tokens"] for t in tokens)
    found = {t["doc_id"] for t in tokens}
    assert 301 not in found
    assert not found & set(range(0, 200, 2))


def test_a_task_runs_one_python_worker_with_the_tokenizer(spark, capsys):
    docs = spark.createDataFrame([(1, "a", "river stone"), (2, None, None)], "doc_id long, source string, text string")
    tokens = corpus_pipeline.encode_tokens(spark, docs, "")
    capsys.readouterr()
    tokens.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert all(t["exact"] for t in tokens.collect())
