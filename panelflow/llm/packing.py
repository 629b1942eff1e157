"""Packing of encoded documents into token sequences of one size.

How many pieces there are of each length is all that a plan needs, and that is at most one number
per length however many documents there are.  So the driver plans on these counts and every task then
looks up the places of its own pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.byte_bpe import shared_encoder
from panelflow.llm.texts import slices, stored

SEQUENCE_TOKENS = 2048


class LengthStock:
    """Pieces left per length, with an index of the sums that two of them make."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts) - 1
        self.counts = np.zeros(len(counts), np.int64)
        self.pairs = np.zeros(2 * len(counts), np.int64)
        for length in np.flatnonzero(counts).tolist():
            self.change(length, int(counts[length]))

    def change(self, length: int, by: int) -> None:
        """Add pieces, or remove them with a negative number; keeps the index of pair sums right."""
        before, after = self.counts[length], self.counts[length] + by
        self.pairs[2 * length] += int(after > 1) - int(before > 1)
        self.counts[length] = 0
        others = np.flatnonzero(self.counts)
        self.pairs[length + others] += int(after > 0) - int(before > 0)
        self.counts[length] = after

    def pair(self, total: int, held: int = 0) -> tuple[int, ...]:
        """The most unequal two lengths in stock that add up to ``total``; one piece of length ``held`` is taken."""
        high = np.arange(min(total - 1, self.size), (total - 1) // 2, -1)
        low = total - high
        fits = (self.counts[high] > (high == held)) & (self.counts[low] > (low == held).astype(int) + (low == high))
        best = np.flatnonzero(fits)[:1]
        return (int(high[best[0]]), int(low[best[0]])) if len(best) else ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths in stock that fill ``gap`` exactly, as few and as long as can be."""
        if self.counts[gap]:
            return (gap,)
        if self.pairs[gap]:
            return self.pair(gap)
        firsts = np.arange(gap - 2, 0, -1)
        for first in firsts[(self.counts[firsts] > 0) & (self.pairs[gap - firsts] > 0)].tolist():
            if rest := self.pair(gap - first, held=first):
                return (first, *rest)
        return ()

    def longest(self, gap: int) -> int:
        """The longest length in stock that fits into ``gap``, or 0."""
        fitting = np.flatnonzero(self.counts[: gap + 1])
        return int(fitting[-1]) if len(fitting) else 0


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``len(counts) - 1`` tokens.

    A sequence opens with the longest piece left.  Its gap is filled by one, two or three pieces that
    match it exactly; where none do, the longest that fits goes in and the rest of the gap is looked
    up again.  The same filling is repeated for as long as the stock of its lengths lasts.

    One row per run of pieces: length, first of them (counted within the length), pieces of this
    length per sequence, first sequence, place in the sequence.
    """
    stock, runs, sequences = LengthStock(counts), [], 0
    taken = np.zeros(len(counts), np.int64)
    while opener := stock.longest(stock.size):
        filling, gap = Counter(), stock.size
        step = (opener,)
        while step:
            for length in step:
                stock.change(length, -1)
            filling.update(step)
            gap -= sum(step)
            following = stock.longest(gap)
            step = (stock.exact(gap) if 0 < gap <= 3 * following else ()) or (following,) * (following > 0)
        more = min(int(stock.counts[length]) // times for length, times in filling.items())
        place = 0
        for length, times in filling.items():
            stock.change(length, -more * times)
            runs.append((length, taken[length], times, sequences, place))
            taken[length] += (1 + more) * times
            place += length * times
        sequences += 1 + more
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def occurrences(values: np.ndarray) -> np.ndarray:
    """How often each value occurred before its place."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered, "left")
    return out


def encoded_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Token ids of every text with ``end_id`` after them, cut into pieces of ``size`` tokens.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids`` (or, with ``digests``, ``ids_crc32``),
    the task that made the piece in ``part``, and in ``nth`` how many of its pieces before were as long.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    content = "ids_crc32 bigint" if digests else "ids array<int>"
    schema = f"`{id_col}` {source.schema['id'].dataType.simpleString()}, piece int, start bigint, length int, {content}, part int, nth bigint"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for first, last, data, bounds in slices(batch.column("text")):
                ids, ends = encoder.encode(data, bounds)
                ids, ends = np.insert(ids, ends[1:], end_id).astype("<u4"), ends + np.arange(len(ends))
                tokens = np.diff(ends)
                pieces = -(-tokens // size)
                text = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(size, tokens[text] - start)
                edges = np.append(0, np.cumsum(length))
                if digests:
                    raw, at = ids.tobytes(), (4 * edges).tolist()
                    values = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())
                else:
                    values = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.astype(np.int32)))
                nth = seen[length] + occurrences(length)
                seen += np.bincount(length, minlength=size + 1)
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column("id"), pa.array(first + text)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int32()),
                     values, pa.array(np.full(len(text), part, np.int32)), pa.array(nth)],
                    [id_col, *(x.split()[0] for x in schema.split(", ")[1:])])

    return source.mapInArrow(encode, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens, in as few as it can.

    Only texts longer than a sequence are cut.  Returns one row per piece: ``id_col``, ``piece``,
    ``start`` (tokens of its text before it), ``length``, ``ids``, ``sequence_id`` and ``offset``, its
    place there; with ``digests``, ``ids_crc32`` stands for ``ids``.  Null and empty texts are the end id alone, rows with
    equal or null ids are texts of their own, and an empty table gives no rows.
    """
    pieces = stored(encoded_pieces(docs, tokenizer_path, end_id, size, id_col, text_col, digests))
    made = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in made.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    runs = plan_sequences(counts)
    begins = runs[:, 0] << 40 | runs[:, 1]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        length, nth = length.to_numpy().astype(np.int64), nth.to_numpy()
        _, first, times, sequence, offset = runs[np.searchsorted(begins, length << 40 | nth, "right") - 1].T
        at = {"sequence_id": sequence + (nth - first) // times, "offset": offset + (nth - first) % times * length}
        return pa.StructArray.from_arrays([pa.array(x) for x in at.values()], names=list(at))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    made = made.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = pieces.join(made, ["part", "length"]).withColumn("at", place("length", F.col("nth") + F.col("earlier")))
    return placed.select(id_col, "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32" if digests else "ids", "at.*")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its tokens in ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
