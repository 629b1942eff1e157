"""Find benchmark questions and answers inside documents.

Benchmark texts are cut into windows of ten words.  One Aho-Corasick automaton holds all windows and
passes once over each document's normalised words; hits are mapped back to places in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.texts import ALPHANUMERIC_WORDS

WINDOW_WORDS = 10
BLOCK_CHARS = 400_000
SCAN_BYTES = 1 << 26
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = bytes(x or 32 for x in ALPHANUMERIC_WORDS.tolist())
LATIN_LOWER = {k: k + 32 for k in range(65, 91)}
FOUND = "n_words bigint, n_hit bigint, hit_items array<string>, spans array<struct<start:int,end:int>>"
KINDS = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))]


def normalised(text: str | None) -> str:
    """The words with one space before, between and after them, one character per UTF-8 byte."""
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def build_automaton(items: list[tuple[str | None, str | None]], size: int) -> ahocorasick.Automaton:
    """Automaton over every window of the items' words; an item with fewer words is one window."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = normalised(text).split(" ")[1:-1]
        for k in range(max(1, len(words) - size + 1) if words else 0):
            own = words[k : k + size]
            windows.setdefault(f" {' '.join(own)} ", (len(own), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(window, found)
    if windows:
        automaton.make_automaton()
    return automaton


def hits(automaton: ahocorasick.Automaton, own: str) -> tuple[np.ndarray, set]:
    """Whether each word of a normalised text lies in a window, and the items with such windows."""
    n = max(0, own.count(" ") - 1)
    found = list(automaton.iter(own)) if n and len(automaton) else []
    if not found:
        return np.zeros(n, bool), set()
    spaces = np.cumsum(np.frombuffer(own.encode("latin-1"), np.uint8) == 32)
    hit, items = np.zeros(n + 1, np.int64), set()
    for end, (length, names) in found:
        last = int(spaces[end]) - 1
        hit[last - length] += 1
        hit[last] -= 1
        items |= names
    return np.cumsum(hit)[:n] > 0, items


def runs(text: str | None, inside: np.ndarray) -> list[dict]:
    """Places in the original text of the runs of hit words."""
    if not inside.any():
        return []
    places = [m.span() for m in WORD.finditer(text.translate(LATIN_LOWER))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def dealt(items: list[tuple[str | None, str]], most: int) -> list[list[tuple[str | None, str]]]:
    """The items in blocks of about ``most`` characters."""
    blocks, size = [[]], 0
    for item in items:
        if size > most:
            blocks, size = [*blocks, []], 0
        blocks[-1].append(item)
        size += len(item[1])
    return blocks


def together(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Batches joined until their texts hold ``most`` bytes."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size > most:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Words of every document that lie in any occurrence of a benchmark window.

    Returns ``id_col``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (SHA-256 of the hit
    items' ids, sorted as text and comma-joined), ``contaminated``, ``hit_items`` and ``spans`` (hit
    runs in the original, in code points).  Null and empty texts have no words and match nothing.
    Items with equal ids count as one; an item without an id marks words but is not listed.  Rows with
    equal or null ids are documents of their own.

    Every task holds the benchmark's texts, which must fit into its memory, and one automaton.  A larger
    benchmark is searched for in blocks of about ``BLOCK_CHARS`` characters, each of them over
    ``SCAN_BYTES`` of documents at a time, so the documents are read once whatever its size.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = dealt([(r["item"], r["text"]) for r in items.collect()], BLOCK_CHARS)
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, {FOUND}"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = build_automaton(blocks[0], window_words) if len(blocks) == 1 else None
        for rows in batches if only else together(batches, SCAN_BYTES):
            texts = rows["text"].to_pylist()
            words = [normalised(x) for x in texts]
            inside, names = [np.zeros(max(0, x.count(" ") - 1), bool) for x in words], [set() for _ in words]
            for block in blocks:
                automaton = only or build_automaton(block, window_words)
                for k, own in enumerate(words):
                    hit, found = hits(automaton, own)
                    inside[k] |= hit
                    names[k] |= found
            columns = [list(map(len, inside)), [int(x.sum()) for x in inside], [sorted(x - {None}) for x in names], list(map(runs, texts, inside))]
            ids = rows["id"]
            columns = [pa.array(x, kind) for x, kind in zip(columns, KINDS)]
            yield pa.RecordBatch.from_arrays([ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids, *columns], ["id", "n_words", "n_hit", "hit_items", "spans"])

    found = source.mapInArrow(search, schema)
    listed = F.array_join("hit_items", ",")
    return found.select(
        F.col("id").alias(id_col), "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hit_items", "spans")
