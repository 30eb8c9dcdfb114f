"""Mixing sources to target weights by entropy balancing.

Every document starts at a rate of one copy. The mix changes these rates as
little as possible, in relative entropy over tokens, so that each source
contributes its target number of tokens. The solution tilts the rates of a
source by a common exponential factor, ``rate = min(cap, prior * exp(dual))``.
The duals solve a convex problem that falls apart by source: each source runs
Newton iterations on a histogram of its documents' priors, which Spark gathers
in one pass. A second pass over the narrow columns turns rates into whole
copies so that the totals still hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.hashing import unit_hash
from tagwise.llm.common import stored

#: Copies a document may have at most.
CAP = 2.0
#: Newton steps; the iteration stands still once it has converged.
STEPS = 40
#: Two levels of so many bins place the rounding threshold of a source.
BINS = 2048


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, share: float = 1.5, weights: tuple = (5, 2, 1), cap: float = CAP) -> DataFrame:
    """Add ``target`` to one row per source (columns source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times the total size. A target stops at ``cap`` times its
    source's size; the excess goes to the other sources by weight until no
    target is above. With targets ``min(cap * size, level * weight)``, that is
    a search for the level: sources fill up in the order of size per weight.
    An empty source gets zero.
    """
    ordered = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    most = F.col("source_size") * F.lit(float(cap))
    total, full = Window.partitionBy(), Window.orderBy("_fill", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sources.withColumn("_weight", weight)
        .withColumn("_fill", most / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(total) * F.lit(float(share)))
        .withColumn("_open", F.sum("_weight").over(total) - F.coalesce(F.sum("_weight").over(full), F.lit(0.0)))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum(most).over(full), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
    )
    # The first source that does not fill up sets the level for all after it.
    level = F.min(F.when(F.col("_fill") >= F.col("_level"), F.struct("_fill", "_level"))).over(total)["_level"]
    target = F.when(F.col("_fill") < F.coalesce(level, F.lit(float("inf"))), most).otherwise(level * F.col("_weight"))
    return placed.withColumn("target", target).drop("_weight", "_fill", "_budget", "_open", "_left", "_level")


def _newton(target: str, bins: str, cap: float) -> Column:
    """The dual of one source: ``sum(tokens * min(cap, prior * exp(dual))) = target``.

    ``bins`` holds structs of prior and tokens. Newton steps on the logarithm
    of both sides, from a start where no rate is capped yet, approach the
    solution from below. They stop where all rates are at the cap.
    """
    free = f"aggregate({bins}, 0D, (s, b) -> s + b.tokens * b.prior)"
    sums = (
        f"aggregate({bins}, named_struct('all', 0D, 'open', 0D), (s, b) -> IF(b.prior * exp(d) < {cap}D, "
        "named_struct('all', s.all + b.tokens * b.prior * exp(d), 'open', s.open + b.tokens * b.prior * exp(d)), "
        f"named_struct('all', s.all + b.tokens * {cap}D, 'open', s.open)), s -> IF(s.open > 0, ln({target} / s.all) * s.all / s.open, 0D))"
    )
    return F.expr(f"IF({target} > 0 AND {free} > 0, aggregate(sequence(1, {STEPS}), ln({target} / {free}), (d, i) -> d + {sums}), -700D)")


def rates(docs: DataFrame, targets: DataFrame, prior: str | None = None, cap: float = CAP) -> DataFrame:
    """One row per source with ``dual``, from documents (source, size) and targets (source, target).

    ``prior`` names a column with the relative wish for each document, above
    zero; it counts in steps of a sixteenth of a power of two.
    """
    level = F.round(F.log2(F.col(prior)) * 16) if prior else F.lit(0.0)
    bins = (
        docs.groupBy("source", F.coalesce(level, F.lit(0.0)).alias("_level"))
        .agg(F.sum("size").alias("_tokens"))
        .groupBy("source")
        .agg(F.sort_array(F.collect_list(F.struct(F.pow(F.lit(2.0), F.col("_level") / 16).alias("prior"), F.col("_tokens").cast("double").alias("tokens")))).alias("_bins"))
    )
    joined = targets.alias("t").join(bins.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source"))).select("t.*", "_bins")
    return joined.withColumn("dual", _newton("target", "_bins", cap)).drop("_bins")


def rounding_thresholds(rated: DataFrame, solved: DataFrame) -> DataFrame:
    """Add ``threshold`` to the sources of ``solved``: below it, a document's draw rounds its rate up.

    ``rated`` holds source, size, copies (the whole part of the rate), part
    (the rest) and draw, a fixed random number. Independent rounding would
    miss a target by chance. Here the threshold lies where the tokens taken
    reach the target, to within one document or a four-millionth of a source.
    Two passes of counting find it, so no source is ever sorted.
    """
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    position = F.least(F.col("draw") / F.col("part"), F.lit(2.0)) / 2
    drawn = rated.filter("part > 0").withColumn("_at", F.least((position * BINS * BINS).cast("long"), F.lit(BINS * BINS - 1)))
    needed = rated.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("_whole"))
    needed = solved.alias("s").join(needed.alias("n"), same("s", "n"), "left").select("s.*", (F.col("target") - F.coalesce("_whole", F.lit(0))).alias("_need"))

    def crossing(bins: DataFrame, level: str) -> DataFrame:
        """The bin of each source in which the running sum reaches the need."""
        running = Window.partitionBy("source").orderBy(level)
        summed = bins.withColumn("_upto", F.sum("_tokens").over(running)).alias("b")
        hit = summed.join(needed.alias("n"), same("b", "n")).filter("_upto >= _need")
        return hit.groupBy("b.source").agg(F.min_by(F.struct(level, (F.col("_need") - F.col("_upto") + F.col("_tokens")).alias("rest"), F.col("_tokens").alias("tokens")), level).alias("_hit"))

    coarse = crossing(drawn.groupBy("source", F.expr(f"_at div {BINS}").alias("_bin")).agg(F.sum("size").alias("_tokens")), "_bin")
    inside = drawn.alias("d").join(coarse.alias("c"), same("d", "c") & (F.expr(f"d._at div {BINS}") == F.col("c._hit._bin")))
    fine = inside.groupBy("d.source", "_at").agg(F.sum("size").alias("_tokens"), F.first("_hit.rest").alias("_rest"))
    upto = F.sum("_tokens").over(Window.partitionBy("source").orderBy("_at"))
    # A bin counts if more than half of it is still needed.
    last = fine.withColumn("_upto", upto).groupBy("source").agg(F.max(F.when(F.col("_upto") - F.col("_tokens") / 2 <= F.col("_rest"), F.col("_at") + 1)).alias("_last"))
    ends = coarse.alias("c").join(last.alias("l"), same("c", "l"), "left").select("c.source", F.coalesce("_last", F.col("_hit._bin") * BINS).alias("_end"))
    # Without a crossing, every part rounds up, or none has any.
    return solved.alias("s").join(ends.alias("e"), same("s", "e"), "left").select("s.*", F.coalesce("_end", F.lit(BINS * BINS)).alias("threshold"))


def mix(docs: DataFrame, sources: DataFrame, sizes: DataFrame, cap: float = CAP, seed: int = 0, prior: str | None = None) -> DataFrame:
    """Add ``copies`` (0 to ``cap``) and the columns of ``sources`` to every document.

    ``docs`` needs doc_id, source and size; ``sizes`` is the same table with
    at least those columns, stored, because it is read several times.
    ``sources`` holds one row per source with source and target. Draws depend
    on id, source and size alone, so reruns agree and repeated rows are taken
    alike. A null source is a source of its own; documents without words take
    part with size zero.
    """
    solved = stored(rates(sizes, sources, prior, cap), "mixture-duals")
    wish = F.coalesce(F.pow(F.lit(2.0), F.round(F.log2(F.col(prior)) * 16) / 16), F.lit(1.0)) if prior else F.lit(1.0)

    def rated(df: DataFrame, by: DataFrame) -> DataFrame:
        rate = F.least(F.lit(float(cap)), wish * F.exp("dual"))
        # Rates that are whole but for the last digits of the iteration count as whole.
        rate = F.when(F.abs(rate - F.round(rate)) < 1e-6, F.round(rate)).otherwise(rate)
        joined = df.alias("d").join(by.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select("d.*", *[f"s.{c}" for c in by.columns if c != "source"])
        return joined.withColumn("_rate", rate).withColumn("copies", F.floor("_rate")).withColumn("part", F.col("_rate") - F.col("copies")).withColumn("draw", unit_hash("mix", seed, "doc_id", "source", "size"))

    thresholds = stored(rounding_thresholds(rated(sizes, solved), solved), "mixture-thresholds")
    at = (F.least(F.col("draw") / F.col("part"), F.lit(2.0)) / 2 * BINS * BINS).cast("long")
    up = (F.col("part") > 0) & (at < F.col("threshold"))
    out = rated(docs, thresholds).withColumn("copies", (F.col("copies") + up.cast("int")).cast("long"))
    return out.drop("_rate", "part", "draw", "dual", "threshold")


def mixed_documents(docs: DataFrame, share: float = 1.5, weights: tuple = (5, 2, 1), cap: float = CAP) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) as the mix takes them: repeated, once, or left out."""
    # All other columns travel in one, so that none clashes with those of the mix.
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    sizes = stored(sized.select("doc_id", "source", "size"), "mixture-sizes")
    sources = stored(capped_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, cap), "mixture-targets")
    taken = mix(sized, sources.select("source", "target"), sizes, cap)
    return taken.select(F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias("document")).select("document.*")
