"""Token ids in length-delimited binary files, with an offset index for reads in any order.

A file is a row of records.  A record is the payload's length (8 bytes), the length's masked
checksum (4 bytes), the payload and its masked checksum (4 bytes), all little-endian.  The checksum
is CRC-32, rotated and shifted by a constant so that a checksum of stored checksums stays useful.
The payload holds one text's token ids, 2 bytes each if the vocabulary allows, else 4.
The index is a table with one row per record, so a reader can take records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.byte_bpe import shared_encoder
from panelflow.llm.texts import slices, stored
from panelflow.session import job_folder

HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")
READ_BLOCK = 1 << 22
INDEX = "part int, file string, offset bigint, size bigint, width int, n_tokens bigint, before bigint"


def masked(data: bytes) -> int:
    """CRC-32 with its bits rotated by 15 and a constant added."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + FOOTER.pack(masked(length)) + payload + FOOTER.pack(masked(payload))


def unframe(record: bytes) -> bytes:
    """The payload of a record; a damaged record raises an error."""
    length, check = HEADER.unpack_from(record)
    payload = record[HEADER.size : HEADER.size + length]
    if masked(record[:8]) != check or len(record) != HEADER.size + length + 4 or FOOTER.unpack_from(record, HEADER.size + length)[0] != masked(payload):
        raise ValueError("damaged record: its checksum does not match")
    return payload


def storage(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    return pa.fs.FileSystem.from_uri(folder) if "://" in folder else (pa.fs.LocalFileSystem(), folder)


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the records in ascending order of ``id_col``.

    Each task writes one file of its range of ids below ``folder`` (by default a new one in the
    cluster's shared storage) under a name of its own, so a repeated task never touches another's
    file; the index names the files that count, as URIs if ``folder`` is one.  Returns the stored index: ``id_col``, ``part``
    (the file's place), ``file``, ``offset``, ``size``, ``width``, ``n_tokens`` and ``start``, the
    ids before the text.  Null and empty texts hold only the end id, null ids come first, and rows
    with equal ids follow each other in any order.
    """
    folder = folder or job_folder(docs.sparkSession, "token-records", fresh=True)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = shared_encoder(tokenizer_path), TaskContext.get()
        kind = np.dtype("<u2" if max(encoder.top_id, end_id) < 1 << 16 else "<u4")
        files, root = storage(folder)
        files.create_dir(root, recursive=True)
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.records"
        offset = before = 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for first, last, data, bounds in slices(batch.column("text")):
                    ids, ends = encoder.encode(data, bounds)
                    ids, ends = np.insert(ids, ends[1:], end_id).astype(kind), ends + np.arange(len(ends))
                    raw, at = ids.tobytes(), (ends * kind.itemsize).tolist()
                    records = [frame(raw[a:b]) for a, b in zip(at, at[1:])]
                    out.write(b"".join(records))
                    sizes, counts = np.fromiter(map(len, records), np.int64, len(records)), np.diff(ends)
                    n = len(records)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(first, n), pa.array(np.full(n, task.partitionId(), np.int32)), pa.array([f"{folder}/{name}"] * n),
                         pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(np.full(n, kind.itemsize, np.int32)),
                         pa.array(counts), pa.array(before + np.cumsum(counts) - counts)],
                        ["id", *(x.split()[0] for x in INDEX.split(", "))])
                    offset, before = offset + int(sizes.sum()), before + int(counts.sum())

    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    index = stored(ordered.mapInArrow(write, f"id {source.schema['id'].dataType.simpleString()}, {INDEX}"))
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    place = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("total").over(place), F.lit(0)).alias("earlier"))
    return index.join(F.broadcast(files), "part").select(
        F.col("id").alias(id_col), "part", "file", "offset", "size", "width", "n_tokens", (F.col("earlier") + F.col("before")).alias("start"))


def read_records(index: DataFrame, id_col: str = "doc_id", digests: bool = False) -> DataFrame:
    """Read the records that the index lists, in any order and any subset, and check their checksums.

    Returns ``id_col``, ``start``, ``n_tokens`` as counted in the file, and ``ids`` (array of bigint)
    or, with ``digests``, ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers.
    """
    last = "ids_crc32 bigint" if digests else "ids array<bigint>"
    source = index.select(F.col(id_col).alias("id"), "start", "part", "file", "offset", "size", "width")
    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = source.repartition(n, "part", F.floor(F.col("offset") / READ_BLOCK))
    schema = f"`{id_col}` {source.schema['id'].dataType.simpleString()}, start bigint, n_tokens bigint, {last}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, handle = None, None
        for batch in batches:
            counts, values = [], []
            for name, offset, size, width in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size", "width"))):
                if name != path:
                    files, place = storage(name)
                    path, handle = name, files.open_input_file(place)
                ids = np.frombuffer(unframe(handle.read_at(size, offset)), f"<u{width}")
                counts.append(len(ids))
                values.append(zlib.crc32(ids.astype("<u4").tobytes()) if digests else ids.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("start"), pa.array(counts, pa.int64()), pa.array(values, pa.int64() if digests else pa.list_(pa.int64()))],
                [id_col, "start", "n_tokens", last.split()[0]])

    return source.mapInArrow(read, schema)
