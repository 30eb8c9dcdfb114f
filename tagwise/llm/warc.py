"""Web archives (WARC) in which every payload is stored once.

Repeated payloads become revisit records that name the capture holding the
payload. Only the headers of captures (id, digest, length) are shuffled to find
them. Reading joins revisits to the captures that they name.

An archive is written and read as text whose lines are whole records, so large
files are split among tasks and no file has to fit in memory. Each archive has
a random id of its own, which every record names in its second line. Those two
lines mark where records begin, and no payload can contain them by chance.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.common import NO_ID, free_name, id_key, stored

_BREAK = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = ("record_id", "id", "type", "url", "date", "digest", "refers_to", "payload_bytes", "payload")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as archives write it."""
    sha = F.sha1(payload)
    parts = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    digits = F.concat(*(F.lpad(F.conv(F.substring(sha, at, n), 16, 32), wide, "0") for at, n, wide in parts))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def originals(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Rows (k, digest, original) for captures (k, digest, bytes) whose payload another one with a larger key has."""
    repeated = captures.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("k").alias("original"), F.min("k").alias("least"))
    return captures.join(repeated.filter("least < original"), "digest").filter("k < original").select("k", "digest", "original").distinct()


def _boundary(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def _record_id(archive: str, key: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", F.lit(archive), key.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for null; line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_bytes: int = 0) -> str:
    """Write one record per row to a new folder ``path`` and return the archive's id.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response and the others revisit it. A null payload is
    empty; a null id is smaller than all others. Rows that are equal in id and
    payload are of the same type. Other columns are not written.
    """
    archive, digest = str(uuid.uuid4()), F.col("digest")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(id_key(id_column).alias("k"), F.col(url_column).alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    revisits = stored(originals(rows.select("k", "digest", F.octet_length("payload").alias("bytes")), least_bytes), "warc-revisits")
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(_BREAK))
    block = F.concat(F.encode(http, "UTF-8"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit(_boundary(archive)),
        _field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _field("WARC-Record-ID", _record_id(archive, F.col("k"), digest)),
        _field("WARC-Source-ID", F.when(F.col("k") != NO_ID, F.col("k"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(again, F.concat(_field("WARC-Profile", F.lit(_REVISIT)), _field("WARC-Refers-To", _record_id(archive, F.col("original"), digest)))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(_BREAK),
    )
    records = rows.join(revisits, ["k", "digest"], "left").withColumn("block", block)
    records = records.select(F.concat(F.encode(head, "UTF-8"), F.col("block")).cast("string").alias("value"))
    about = f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\nContent-Type: application/warc-fields\r\nContent-Length: 22"
    about = pages.sparkSession.range(1).select(F.lit(about + _BREAK + "format: WARC File 1.1\n").alias("value"))
    records.union(about).write.option("lineSep", _BREAK).text(path)
    return archive


def read_archives(spark: SparkSession, path: str, archive: str | None = None, version: str = "1.0") -> DataFrame:
    """The response and revisit records of a folder of archives.

    ``archive`` is the id that :func:`write_archives` returned. Without it, a
    record begins at every line that names the format's ``version``, as archives
    from elsewhere need; if a payload has such a line too, reading fails instead
    of cutting the record.
    ``payload`` is the body after the HTTP headers, empty for a revisit.
    """
    lines = spark.read.option("lineSep", _boundary(archive) if archive else f"WARC/{version}\r\n").text(path)
    header = F.substring_index("value", _BREAK, 1)
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))
    long = F.octet_length("header") + 5
    parsed = lines.filter(F.col("value") != "").select("value", header.alias("header")).select(
        *(field(f).alias(n) for n, f in (("record_id", "WARC-Record-ID"), ("type", "WARC-Type"), ("url", "WARC-Target-URI"), ("date", "WARC-Date"), ("refers_to", "WARC-Refers-To"), ("kind", "Content-Type"))),
        field("WARC-Source-ID").cast("long").alias("id"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        field("Content-Length").cast("int").alias("length"),
        F.substring(F.col("value").cast("binary"), long, F.octet_length("value")).alias("rest"),
    )
    parsed = parsed.filter(F.col("type").isin("response", "revisit"))
    whole = F.when(F.octet_length("rest") >= F.col("length"), F.substring("rest", F.lit(1), F.col("length"))).otherwise(F.raise_error(F.concat(F.lit("a payload holds the mark of a new record: "), "record_id")))
    headers = F.when(F.startswith("kind", F.lit("application/http")), F.octet_length(F.substring_index(F.col("block").cast("string"), _BREAK, 1)) + 4).otherwise(0)
    bodies = parsed.withColumn("block", whole).withColumn("payload", F.substring("block", headers + 1, F.octet_length("block")))
    return bodies.withColumn("payload_bytes", F.octet_length("payload").cast("long")).select(*_COLUMNS)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with ``columns`` of each revisit, and ``original_id``, taken from the response that it refers to.

    A revisit whose response is missing gets nulls.
    """
    original, key, named = free_name(records, "original_id", "original", "named")
    responses = records.filter("type = 'response'").select(F.col("record_id").alias(key), F.struct(F.col("id").alias("id"), *columns).alias(named))
    found = records.filter("type = 'revisit'").join(responses.dropDuplicates([key]), F.col("refers_to") == F.col(key), "left")
    found = found.withColumns({c: F.col(f"{named}.{c}") for c in columns} | {original: F.col(f"{named}.id")}).select(*records.columns, original)
    return records.filter("type = 'response'").withColumn(original, F.lit(None).cast("long")).union(found)
