"""Exact quantiles per group without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, percents: Sequence[int], widths: Sequence[int]) -> DataFrame:
    """Rows (group, percent, value): the smallest occurring value that ``percent`` percent of the group's values don't exceed.

    ``value`` is a whole number. The values of each group are counted in
    intervals of the first of the descending ``widths``, then those in the
    interval that holds the quantile in intervals of the next, down to a width
    of 1. So only counts are sorted, however many rows a group has. ``df`` is
    read once for each width and should be stored. Rows with a null group or
    value are left out.
    """
    rows = df.select(group, F.col(value).cast("long").alias("v")).filter(F.col(group).isNotNull() & F.col("v").isNotNull())
    place = lambda p: F.floor((F.lit(p) * F.col("n") + 99) / 100).cast("long")
    each = F.inline(F.array(*(F.struct(F.lit(p).alias("percent"), place(p).alias("k")) for p in percents)))
    wanted = rows.groupBy(group).agg(F.count("*").alias("n")).select(group, each).withColumn("low", F.lit(0).cast("long"))
    outer = F.lit(0).cast("long")
    for width in widths:
        start = (F.floor(F.col("v") / width) * width).cast("long")
        inside = rows.withColumn("low", outer)
        if width != widths[0]:
            inside = inside.join(wanted.select(group, "low").distinct(), [group, "low"])
        counts = inside.groupBy(group, "low", start.alias("start")).agg(F.count("*").alias("n"))
        upto = counts.withColumn("upto", F.sum("n").over(Window.partitionBy(group, "low").orderBy("start")))
        hit = (F.col("upto") >= F.col("k")) & (F.col("upto") - F.col("n") < F.col("k"))
        wanted = upto.join(wanted, [group, "low"]).filter(hit)
        wanted = wanted.select(group, "percent", (F.col("k") - F.col("upto") + F.col("n")).alias("k"), F.col("start").alias("low"))
        outer = start
    return wanted.select(group, "percent", F.col("low").alias(value))
