"""Compression of vectors to one byte per part, with codebooks fitted by Lloyd's algorithm.

A vector is cut into equal consecutive parts, and each part's position has a codebook of its own.  While
fitting, every part lives in a partition with others of its position and nearest entry, so an entry's mean
comes from rows that already lie together.  After an update only the parts whose nearest entry changed
move to another partition.  Groups are salted: an entry that most parts are near spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.texts import stored
from panelflow.llm.vectors import common_length, whole_steps

PARTS, ENTRIES, ROUNDS, STEPS = 16, 64, 2, 256
MEMBERS = "position int, salt int, entry int, nearest int, part array<bigint>"


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as (vector, position, place in the part); zeros fill up the last part."""
    width = -(-vectors.shape[1] // parts)
    return np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1]))).reshape(len(vectors), parts, width)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, the first of equally near ones, and the squared distance.

    Exact for whole numbers while the squares stay below 2**53.
    """
    squares = (parts**2).sum(1)[:, None] - 2 * parts @ codebook.T + (codebook**2).sum(1)
    best = squares.argmin(1)
    return best, squares[np.arange(len(parts)), best]


def members(position: np.ndarray, salt: np.ndarray, entry: np.ndarray, found: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
    numbers = [pa.array(x, pa.int32()) for x in (position, salt, entry, found)]
    return pa.RecordBatch.from_arrays([*numbers, pa.ListArray.from_arrays(pa.array(ends), pa.array(parts.ravel().astype(np.int64)))],
                                      [x.split()[0] for x in MEMBERS.split(", ")])


def first_entries(vectors: DataFrame, length: int, steps: int, entries: int, id_col: str, vector_col: str) -> np.ndarray:
    """The usable vectors of the smallest ids, in whole steps; null ids come last."""
    source = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, block = whole_steps(batch.column("vector"), length, steps)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * length
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column("id"), pa.array(rows)), pa.ListArray.from_arrays(pa.array(ends), pa.array(block.ravel()))], ["id", "vector"])

    found = source.mapInArrow(usable, f"id {source.schema['id'].dataType.simpleString()}, vector array<double>")
    rows = found.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    return np.array([r["vector"] for r in rows], float).reshape(len(rows), length)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as whole numbers (position, entry, place in the part), fitted to all usable vectors.

    They start as the parts of the vectors with the smallest ids.  Each round finds every part's nearest
    entry and then moves each entry to the mean of its parts, rounded down; one without parts stays.
    Fewer usable vectors than ``entries`` give as many entries as there are, none give none.
    """
    length = common_length(vectors, vector_col)
    codebooks = cut(first_entries(vectors, length, steps, entries, id_col, vector_col), parts).transpose(1, 0, 2)
    if not codebooks.size:
        return codebooks.astype(np.int64)
    salts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner = ["position", "nearest", "salt"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every part of every vector with its nearest entry; salts go round, so that equal vectors part ways."""
        turn = TaskContext.get().partitionId()
        for batch in batches:
            block = cut(whole_steps(batch.column(0), length, steps)[1], parts)
            salt = (turn + np.arange(len(block))) % salts
            turn += len(block)
            for position in range(parts):
                found = nearest(block[:, position], codebooks[position])[0]
                yield members(np.full(len(block), position), salt, np.full(len(block), -1), found, block[:, position])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members with the entry that they lie with and the one that is nearest now."""
        for batch in batches:
            position, salt, entry = (batch.column(c).to_numpy() for c in ("position", "salt", "nearest"))
            block = batch.column("part").flatten().to_numpy().reshape(len(position), -1).astype(float)
            found = np.empty(len(position), np.int64)
            for k in np.unique(position):
                found[position == k] = nearest(block[position == k], codebooks[k])[0]
            yield members(position, salt, entry, found, block)

    resident = None
    for _ in range(rounds):
        if resident is None:
            resident = stored(vectors.select(vectors[vector_col]).mapInArrow(deal, MEMBERS).repartition(*owner))
        else:
            judged = stored(resident.mapInArrow(judge, MEMBERS))
            moved = stored(judged.where("nearest <> entry").repartition(*owner))
            resident = judged.where("nearest = entry").union(moved)
        sums = [F.sum(F.col("part")[k]) for k in range(codebooks.shape[2])]
        updated = codebooks.copy()
        for position, entry, count, *total in resident.groupBy("position", "nearest").agg(F.count(F.lit(1)), *sums).collect():
            updated[position, entry] = [x // count for x in total]
        codebooks = updated
    return codebooks.astype(np.int64)


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, steps: int = STEPS, keep: tuple[str, ...] = (),
                   id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One byte per part of every usable vector: the place of its nearest codebook entry.

    Returns ``id_col``, the columns named in ``keep``, ``code`` (binary) and ``error`` (squared distance in steps,
    summed over the parts).  Vectors that are null, hold a null or non-finite entry,
    or have another length than most are left out; repeated rows stay.
    """
    length = common_length(vectors, vector_col) if codebooks.size else 0
    source = vectors.select(vectors[vector_col], *(vectors[c] for c in (id_col, *keep)))
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in source.schema[1:])
    books = codebooks.astype(float)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, block = whole_steps(batch.column(0), length, steps)
            if not len(rows):
                continue
            block = cut(block, len(books))
            found = [nearest(block[:, k], books[k]) for k in range(len(books))]
            codes = np.array([x for x, _ in found], np.uint8).T
            error = np.sum([x for _, x in found], axis=0)
            others = [pc.take(x, pa.array(rows)) for x in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([*others, pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(error.astype(np.int64))],
                                             [id_col, *keep, "code", "error"])

    return source.mapInArrow(encode, f"{schema}, code binary, error bigint")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray, length: int, steps: int = STEPS, code_col: str = "code") -> DataFrame:
    """``codes`` with the vector that each code stands for in ``decoded``; null codes give null."""

    @F.arrow_udf("array<double>")
    def decoded(code: pa.Array) -> pa.Array:
        places = [None if x is None else np.frombuffer(x, np.uint8) for x in code.to_pylist()]
        positions = np.arange(len(codebooks))
        return pa.array([None if x is None else codebooks[positions, x].ravel()[:length] / steps for x in places], pa.list_(pa.float64()))

    return codes.withColumn("decoded", decoded(code_col))
