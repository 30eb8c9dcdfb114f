"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tagwise.session import CHECKPOINT_CONF, checkpoint_root, reliable, work_dir


def test_work_dirs_live_under_the_session_folder(spark):
    root = spark.conf.get(CHECKPOINT_CONF)
    assert checkpoint_root(spark) == root
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_reliable_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id * 2 AS x")
    kept = reliable(df)
    assert sorted(r["x"] for r in kept.collect()) == list(range(0, 200, 2))
    assert kept.count() == 100 and kept.rdd.getNumPartitions() >= 1


def test_jobs_run_in_a_plain_local_session(small_folder):
    """A separate process, because the other tests configure their session."""
    code = (
        "import sys; from pyspark.sql import SparkSession; from tagwise.plans.prepare import prepare_corpus; "
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); "
        "assert prepare_corpus(s, sys.argv[1]).count() > 0"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = os.environ | {"PYTHONPATH": root, "TMPDIR": scratch, "SPARK_LOCAL_DIRS": scratch}
    done = subprocess.run([sys.executable, "-c", code, small_folder], env=env, cwd=scratch, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
