"""Figure matching and the spelling pass on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwise.operators import reconcile


def _figures(spark):
    # Made-up file pools: duplicates across pools, a one-byte difference, an empty file.
    rows = [
        (1, "document", "rId1", b"\x89PNGaaa"),
        (2, "document", "rId2", b"\x89PNGbbb"),
        (3, "document", "rId3", b""),
        (4, "document", "rId4", b"\x89PNGzzz"),
        (5, "plot", "a.png", b"\x89PNGaaa"),
        (6, "backup", "b.png", b"\x89PNGaaa"),
        (7, "backup", "a.png", b"\x89PNGaaa"),
        (8, "appendix", "z.png", b"\x89PNGbbb"),
        (9, "plot", "c.png", b"\x89PNGbbc"),
        (10, "plot", "empty.png", b""),
    ]
    return spark.createDataFrame(rows, "figure_id long, pool string, name string, content binary")


def test_first_and_all_matches(spark):
    figs = _figures(spark)
    items = figs.filter(F.col("pool") == "document")
    first = {r["name"]: (r["match_pool"], r["match_name"]) for r in reconcile.match_by_content(items, figs).collect()}
    assert first == {
        "rId1": ("backup", "a.png"),
        "rId2": ("appendix", "z.png"),
        "rId3": ("plot", "empty.png"),
        "rId4": (None, None),
    }
    every = reconcile.match_by_content(items, figs, all_matches=True).collect()
    pairs = sorted((r["name"], r["match_pool"] or "", r["match_name"] or "") for r in every)
    assert pairs == [
        ("rId1", "backup", "a.png"), ("rId1", "backup", "b.png"), ("rId1", "plot", "a.png"),
        ("rId2", "appendix", "z.png"), ("rId3", "plot", "empty.png"), ("rId4", "", ""),
    ]


def test_slot_status(spark):
    figs = _figures(spark)
    slots = spark.createDataFrame(
        [
            ("rId1", "Fig 1", "plot", "a.png"),
            ("rId2", "Fig 2", "plot", "c.png"),
            ("rId9", "Fig 9", "plot", "a.png"),
            ("rId4", "Fig 4", "plot", "gone.png"),
        ],
        "slot string, label string, expected_pool string, expected_name string",
    )
    got = {r["slot"]: (r["status"], r["source_pool"], r["source_name"]) for r in reconcile.reconcile_slots(figs, slots).collect()}
    assert got == {
        "rId1": ("OK", "backup", "a.png"),
        "rId2": ("MISMATCH", "appendix", "z.png"),
        "rId9": ("MISSING", None, None),
        "rId4": ("MISMATCH", None, None),
    }


def test_spelling_rules_in_order_and_idempotent(spark):
    rows = [
        (1, "We utilized and utilized it; it summarizes."),
        (2, "penalized models penalize"),
        (3, "See http://example.org for the visualization"),
        (4, "Visualization of tables inner joined"),
        (5, "nothing to change"),
        (6, ""),
    ]
    df = spark.createDataFrame(rows, "para_id long, text string")
    got = {r["para_id"]: (r["text"], r["fixes"]) for r in reconcile.normalize_spelling(df).collect()}
    assert got[1] == ("We utilised and utilised it; it summarises.", 2)
    # 'penalize' runs first and already rewrites 'penalized', so that rule never fires.
    assert got[2] == ("penalised models penalise", 1)
    assert got[3] == ("See http://example.org for the visualization", 0)
    assert got[4] == ("Visualisation of tables inner-joined", 2)
    assert got[5] == ("nothing to change", 0) and got[6] == ("", 0)
    again = reconcile.normalize_spelling(reconcile.normalize_spelling(df).drop("fixes")).collect()
    assert all(r["fixes"] == 0 for r in again)


def test_verify_content(spark):
    # Made-up expected and actual files.
    expected = spark.createDataFrame([("a", b"1"), ("b", b"2"), ("c", b"")], "name string, content binary")
    actual = spark.createDataFrame([("a", b"1"), ("b", b"3"), ("c", b"")], "name string, content binary")
    got = {r["name"]: r["status"] for r in reconcile.verify_content(expected, actual.filter("name <> 'c'")).collect()}
    assert got == {"a": "OK", "b": "MISMATCH", "c": "MISSING"}
    same = {r["name"]: r["status"] for r in reconcile.verify_content(expected, actual).collect()}
    assert same["c"] == "OK"
