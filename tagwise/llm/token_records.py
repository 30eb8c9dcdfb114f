"""Token ids of a corpus as checksummed binary records, with an offset index.

A record frames one document::

    length   8 bytes   bytes of the payload, little-endian
    check    4 bytes   masked CRC-32 of the length
    payload            document id (8 bytes, signed), bytes per token id (1 byte: 2 or 4), token ids
    check    4 bytes   masked CRC-32 of the payload
    end      1 byte    a line feed

Files hold the documents in ascending id order: ``part-00000`` before
``part-00001``. The index is a Parquet table with file, offset and length of
every record, so a training job can read records in any order by seeking.

Spark's own writer makes the files. A task that runs twice, or on an executor
that is lost, leaves no half-written file behind.
"""

from __future__ import annotations

import os
import struct
import zlib
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.common import NO_ID, id_key
from tagwise.llm.tokens import WordwiseEncoder, byte_letters, special_pattern, tokenizer_file

END = b"\n"
_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that checksums of data that holds checksums stay strong."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def packed(k: int, ids: bytes) -> bytes:
    """Payload of a document; ids come as 4 bytes each and take 2 where all of them fit."""
    tokens = np.frombuffer(ids, "<u4")
    width = 2 if not len(tokens) or tokens.max() < 1 << 16 else 4
    return struct.pack("<qB", k, width) + tokens.astype(f"<u{width}").tobytes()


def unpacked(payload: bytes) -> tuple[int, np.ndarray]:
    """Document id and token ids of a payload."""
    k, width = struct.unpack_from("<qB", payload)
    return k, np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4")


def frame(payload: bytes) -> bytes:
    """One record without its end byte."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _CHECK.pack(masked_crc(length)), payload, _CHECK.pack(masked_crc(payload))))


def frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of every record in ``data``; raises ValueError on damage."""
    at = 0
    while at < len(data):
        if at + _HEAD.size > len(data):
            raise ValueError(f"record at byte {at} is cut off")
        length, check = _HEAD.unpack_from(data, at)
        if masked_crc(data[at : at + 8]) != check:
            raise ValueError(f"length of the record at byte {at} is damaged")
        begin, end = at + _HEAD.size, at + _HEAD.size + length
        payload = data[begin:end]
        if len(data) < end + 5 or data[end + 4 : end + 5] != END or masked_crc(payload) != _CHECK.unpack_from(data, end)[0]:
            raise ValueError(f"payload of the record at byte {at} is damaged")
        yield at, payload
        at = end + 5


@cache
def library_encoder(path: str) -> WordwiseEncoder:
    """Encoder with the tokenizers library's byte-level BPE model.

    A Python worker keeps it, and the words it knows, from task to task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    letters = "".join(sorted(byte_letters(), key=byte_letters().get))

    def word(text: str) -> bytes:
        spelled, _ = charmap_decode(text.encode(), "strict", letters)
        ids = [t.id for t in tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    return WordwiseEncoder(word, whole, special_pattern([t.content for t in tokenizer.get_added_tokens_decoder().values()]))


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    partitions: int | None = None,
) -> None:
    """Encode every document and write record files to ``path``/records.

    A null text has only the end id. A null document id is written as the
    smallest 64-bit integer and sorts first. Repeated ids each get a record.
    The tokenizer file is read on the driver's file system and sent along.
    ``partitions`` sets the number of files; keep each well under 1 GB.
    """
    definition = tokenizer_file(docs.sparkSession, tokenizer)
    end = struct.pack("<I", end_id)

    def encode(batches):
        encoder = library_encoder(definition())
        for batch in batches:
            ids = batch.column("k").to_pylist()
            rows = [frame(packed(k, encoder.encode(t or "") + end)) for k, t in zip(ids, batch.column("t").to_pylist())]
            for at in range(0, len(rows), 256):
                yield pa.RecordBatch.from_arrays([pa.array(rows[at : at + 256], pa.binary())], ["value"])

    rows = docs.select(id_key(id_column).alias("k"), F.col(text_column).cast("string").alias("t"))
    ordered = rows.repartitionByRange(*([partitions] if partitions else []), "k", F.xxhash64("t")).sortWithinPartitions("k", F.xxhash64("t"))
    framed = ordered.mapInArrow(encode, "value binary")
    # Spark's text writer puts the bytes of a string down as they are.
    framed.select(F.col("value").cast("string")).write.text(f"{path}/records", lineSep=END.decode())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: file, offset, length, doc_id, ids (little-endian unsigned 32-bit integers).

    Every checksum is tested; a damaged file raises an error.
    """

    def parse(batches):
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for at, payload in frames(data.as_py()):
                    k, ids = unpacked(payload)
                    rows.append((os.path.basename(name), at, len(payload) + 17, None if k == NO_ID else k, ids.tobytes()))
                    held += len(payload)
                    if held > 1 << 22:
                        yield _record_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _record_batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    return files.select("path", "content").mapInArrow(parse, "file string, offset long, length long, doc_id long, ids binary")


_RECORD = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _RECORD)], schema=_RECORD)


def write_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the records once, and write and return their index with the position of each in the token stream.

    Columns: file, offset, length, doc_id, start (ids of all records before
    this one), n_tokens, ids_crc32 (unsigned CRC-32 of the ids).
    """
    entry = read_records(spark, path).select(
        "file", "offset", "length", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    entry.write.parquet(f"{path}/entries")
    entry = spark.read.parquet(f"{path}/entries")
    in_file = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: the only step that sees all files together.
    files = entry.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base")
    )
    placed = entry.withColumn("before", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).join(files, "file")
    placed.select(
        "file", "offset", "length", "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    ).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_at(file, offset: int, length: int) -> tuple[int, np.ndarray]:
    """Document id and token ids of one record of an open file, found through the index."""
    file.seek(offset)
    [(_, payload)] = frames(file.read(length))
    return unpacked(payload)
