"""The command line runs jobs end to end over stored tables."""

from __future__ import annotations

import os

from tagwise.__main__ import main


def test_prepare_explore_figures_spelling(spark, folder, scratch, capsys):
    base = os.path.join(scratch, "cli")
    corpus = os.path.join(base, "corpus")
    assert main(["prepare", "--tables", folder, "--out", corpus]) == 0
    assert "tagged" in capsys.readouterr().out
    assert spark.read.parquet(corpus).count() > 0
    assert main(["explore", "--corpus", corpus, "--tables", folder, "--out", os.path.join(base, "explore")]) == 0
    out = capsys.readouterr().out
    assert out.count(" rows") == 7
    assert main(["figures", "--tables", folder, "--out", os.path.join(base, "figures")]) == 0
    lines = capsys.readouterr().out.split()
    counts = {lines[i].rstrip(":"): int(lines[i + 1]) for i in range(0, len(lines), 2)}
    assert set(counts) <= {"OK", "MISMATCH", "MISSING"} and sum(counts.values()) == 30
    assert main(["spelling", "--tables", folder, "--out", os.path.join(base, "spelling")]) == 0
    assert capsys.readouterr().out.startswith("fixes: ")
