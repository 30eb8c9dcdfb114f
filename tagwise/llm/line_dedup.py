"""Removal of lines that many documents share, natively in Spark SQL.

Line hashes are spread over ranges, sorted within each by document, and read
in that order: the first documents of each hash decide whether the line is
common and which document keeps it. A common line of a third of all documents
spreads over many ranges, each of which passes on a handful of rows. The
result is a sparse bitmap of dropped lines for each document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.common import free_name, id_key

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lines for which one entry of a bitmap stands.
_BITS = 63


def line_key(line: Column | str) -> Column:
    """The line without ASCII white space at its ends, with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _UPPER.lower())


def dropped_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to drop: columns k, t and dropped (map of line number div 63 to bits).

    A line counts if its key has at least ``min_chars`` code points and occurs
    in at least ``min_docs`` documents. The largest id keeps all its copies;
    every other document loses all of them. ``k`` is the id, a null one as the
    smallest long, and ``t`` a hash of the text; rows that share an id count
    as one document. Documents that lose nothing have no row.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = docs.select(id_key(id_column).alias("k"), F.xxhash64(text).alias("t"), F.posexplode(F.split(text, "\n", -1)).alias("p", "line"))
    # Trimming and lower case never lengthen a line.
    keyed = lines.filter(F.char_length("line") >= min_chars).withColumn("line", line_key("line")).filter(F.char_length("line") >= min_chars)
    hashed = keyed.select("k", "t", "p", F.xxhash64("line").alias("h"))
    first = Window.partitionBy("h").orderBy(F.col("k").desc())
    ranged = hashed.select("h", "k").repartitionByRange("h", F.col("k").desc()).dropDuplicates(["h", "k"])
    common = (
        ranged.withColumn("n", F.row_number().over(first))
        .filter(F.col("n") <= min_docs)
        .groupBy("h")
        .agg(F.max("k").alias("keeper"), F.count("*").alias("n"))
        .filter(F.col("n") >= min_docs)
        .select("h", "keeper")
    )
    lost = hashed.join(common, "h").filter("k <> keeper")
    bits = lost.groupBy("k", "t", F.expr(f"p div {_BITS}").cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, p % {_BITS})")).alias("bits"))
    return bits.groupBy("k", "t").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with common lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A null text counts as one empty line and becomes an empty text. All rows
    stay, repeated ones too. New columns get underscores at their end where a
    name is taken.
    """
    k, t, lines, n_lines, n_dropped = free_name(docs, "k", "t", "lines", "n_lines", "n_dropped")
    maps = dropped_lines(docs, id_column, text_column, min_chars, min_docs).withColumnsRenamed({"k": k, "t": t})
    [dropped] = free_name(docs, "dropped")
    maps = maps.withColumnRenamed("dropped", dropped)
    text = F.coalesce(F.col(text_column), F.lit(""))
    joined = docs.withColumns({k: id_key(id_column), t: F.xxhash64(text)}).join(maps, [k, t], "left")
    split = F.split(text, "\n", -1)

    def keeps(_, i: Column) -> Column:
        bits = F.try_element_at(F.col(dropped), F.floor(i / _BITS).cast("int"))
        return F.coalesce(F.call_function("getbit", bits, i % _BITS) == 0, F.lit(True))

    kept = F.when(F.col(dropped).isNull(), text).otherwise(F.array_join(F.filter(split, keeps), "\n"))
    lost = F.coalesce(F.aggregate(F.map_values(dropped), F.lit(0), lambda s, b: s + F.bit_count(b)), F.lit(0))
    out = joined.withColumns({n_lines: F.regexp_count(text, F.lit("\n")).cast("long") + 1, n_dropped: lost.cast("long"), text_column: kept})
    return out.select(*docs.columns, n_lines, n_dropped)
