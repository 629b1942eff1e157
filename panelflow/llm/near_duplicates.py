"""Find documents whose sets of five-word shingles overlap by three quarters or more.

MinHash signatures are cut into bands, and documents that share a band are candidates.  A candidate
pair is verified step by step: signatures are compared a batch at a time, and the pair is dropped as
soon as the posterior probability that it is similar enough falls under a chosen miss probability.
Survivors are confirmed on their full shingle sets.

Groups of thousands of near copies would give millions of pairs.  So copies with equal words are one
node, every document is first compared with the most crowded member of its bands only, and other
pairs that share a band are compared only where the first links leave them in separate components.
What those comparisons leave is confirmed in tiles, so a text never travels once for each pair.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.components import connected_components
from panelflow.llm.texts import BYTE_CODES, SPACED_WORDS, U, keyed, mix, slices, span_hashes, spans, stored, windows

SHINGLE_WORDS = 5
SIMILARITY = 75
BANDS, BAND_HASHES = 38, 5
HASHES, BATCH = 192, 16
MISS = 1e-4
BLOCK, OUTSIDE_BLOCK = 256, 2048
FACTORS = (mix(np.arange(1, HASHES + 1, dtype=U)) >> U(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (mix(np.arange(1001, HASHES + 1001, dtype=U)) >> U(32)).astype(np.uint32)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Hash and text of every shingle in the order of the texts, and the folded words' bytes and places."""
    folded = SPACED_WORDS[data]
    starts, ends, words = spans(folded > 0, bounds)
    hashes, texts, _ = windows(span_hashes(BYTE_CODES[folded], starts, ends), words, SHINGLE_WORDS, short=True)
    order = np.argsort(texts, kind="stable")
    return hashes[order], texts[order], (folded, starts, ends, words)


def sign_texts(texts: DataFrame) -> DataFrame:
    """Number of distinct shingles, digest of the words and MinHash signature for ``id`` and ``text``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column("text")):
                n = last - first
                hashes, own, (folded, _, _, words) = shingles(data, bounds)
                keys, shift = keyed(hashes, own, n)
                counts = np.bincount((np.unique(keys) >> shift).astype(np.int64), minlength=n)
                raw, at = folded.tobytes().replace(b"\0", b" "), bounds.tolist()
                digests = [hashlib.blake2b(b" ".join(raw[a:b].split()), digest_size=16).digest() for a, b in zip(at, at[1:])]
                signatures = np.zeros((n, HASHES), np.uint32)
                full = np.flatnonzero(counts)
                if len(full):
                    begins, small = np.searchsorted(own, full), (hashes >> U(32)).astype(np.uint32)
                    for k in range(HASHES):
                        signatures[full, k] = np.minimum.reduceat(small * FACTORS[k] + SHIFTS[k], begins)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, n), pa.array(counts), pa.array(digests, pa.binary()), pa.array([x.tobytes() for x in signatures], pa.binary())],
                    ["id", "n_shingles", "digest", "signature"])

    return texts.mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, n_shingles bigint, digest binary, signature binary")


@functools.cache
def least_matches() -> np.ndarray:
    """After each batch, the fewest equal hashes with which a pair may still be similar enough.

    With a flat prior, the chance that the similarity is at least s after m of n hashes agree is that
    of at most m successes in n + 1 trials that each succeed with probability s.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        k = np.arange(n + 2)
        logs = np.append(0, np.cumsum(np.log(np.arange(1, n + 2))))
        s = SIMILARITY / 100
        chance = np.exp(logs[n + 1] - logs[k] - logs[n + 1 - k] + k * np.log(s) + (n + 1 - k) * np.log(1 - s))
        out.append(int(np.searchsorted(np.cumsum(chance), MISS)))
    return np.array(out)


def as_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, HASHES)


def similar(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places of the pairs of rows ``left[a]``, ``right[b]`` that no batch of hashes rules out."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for k, most in enumerate(least_matches()):
        own = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[a[alive], own] == right[b[alive], own]).sum(axis=1)
        alive, matches = alive[matches >= most], matches[matches >= most]
    return alive


def survivors(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that the sequential comparison of their signatures does not rule out."""
    for side in "ab":
        pairs = pairs.join(signatures.select(F.col("id").alias(side), F.col("signature").alias(f"{side}_signature")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).take(pa.array(own[similar(*(as_matrix(batch.column(f"{x}_signature")) for x in "ab"), own, own)]))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_signature", "b_signature").mapInArrow(compare, f"a {kind}, b {kind}")


def compare_parts(placed: DataFrame, signatures: DataFrame) -> DataFrame:
    """Documents that share a band but no component yet, with the partners that are not ruled out.

    ``placed`` has ``id``, ``band``, the band's number ``k`` and ``component``.  In each band, members outside its largest
    component (``main``) meet all others.  A crowded band is dealt out in blocks of about ``BLOCK`` members,
    and its outsiders in blocks of about ``OUTSIDE_BLOCK``.  Each two blocks meet in a group of their own,
    where signatures are compared without writing pairs down, so no group grows with the band.
    Per block, an outsider gives one row with its ``partners``, and each partner one row with none.
    A pair that shares several bands counts in the first of them only.
    """
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    blocks = largest.where("parts > 1").select(
        "band", F.col("main.component").alias("main"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
        F.ceil((F.col("n") - F.col("main.n")) / OUTSIDE_BLOCK).alias("outside_blocks"))
    split = placed.join(blocks, "band")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), count)

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    members = split.withColumn("block", own("blocks")).withColumn("outside_block", each("outside_blocks")).withColumn("outside", F.lit(False))
    outside = split.where("component <> main").withColumn("block", each("blocks")).withColumn("outside_block", own("outside_blocks")).withColumn("outside", F.lit(True))
    columns = ["band", "block", "outside_block", "k", "outside", "id", "component", "main"]
    kind = placed.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        outside, ids, component, main = (table[c].to_numpy() for c in ("outside", "id", "component", "main"))
        rows = as_matrix(table["signature"])
        found = []
        inner, outer = np.flatnonzero(~outside), np.flatnonzero(outside)
        for own in np.array_split(outer, -(-len(outer) // BLOCK) or 1):
            a, b = np.repeat(own, len(inner)), np.tile(inner, len(own))
            # Two outsiders meet from both sides; one is enough.
            open_ = (component[a] != component[b]) & ((component[b] == main[b]) | (ids[b] < ids[a]))
            a, b = a[open_], b[open_]
            alive = similar(rows, rows, a, b)
            a, b = a[alive], b[alive]
            for k in range(table["k"][0].as_py()):
                own_band = slice(k * BAND_HASHES, (k + 1) * BAND_HASHES)
                fresh = (rows[a, own_band] != rows[b, own_band]).any(axis=1)
                a, b = a[fresh], b[fresh]
            found.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*found))
        searching, counts = np.unique(a, return_counts=True)
        met = np.unique(b)
        ends = np.r_[0, np.cumsum(counts), np.full(len(met), len(b))].astype(np.int32)
        names = table["id"].combine_chunks()
        partners = pa.ListArray.from_arrays(pa.array(ends), names.take(pa.array(b[np.argsort(a, kind="stable")])))
        own = pa.array(np.r_[searching, met].astype(np.int64))
        return pa.table([table["main"].take(own), names.take(own), partners], ["main", "id", "partners"])

    dealt = members.select(columns).unionAll(outside.select(columns)).join(signatures, "id")
    return dealt.groupBy("band", "block", "outside_block").applyInArrow(compare, f"main {kind}, id {kind}, partners array<{kind}>")


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    sets = []
    for first, last, data, bounds in slices(texts):
        hashes, own, _ = shingles(data, bounds)
        at = np.searchsorted(own, np.arange(last - first + 1))
        sets += [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
    return sets


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets overlap enough; sets of too different sizes can't."""
    if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILARITY * (len(a) + len(b) - both)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [alike(*shingle_sets(pa.array([a.as_py(), b.as_py()]))) for a, b in zip(batch.column("a_text"), batch.column("b_text"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compare, f"a {kind}, b {kind}")


def confirmed_parts(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` among the rows of ``compare_parts`` whose full shingle sets are similar enough.

    Hundreds of documents just under the limit may each meet thousands of near copies.  So the pairs
    around one component form a grid of searching documents by partners, cut into tiles of about
    ``BLOCK`` by ``BLOCK``.  A text travels once to each tile, not once for each pair.
    """
    searching = F.size("partners") > 0
    sides = [F.approx_count_distinct(F.when(side, F.col("id"))) for side in (searching, ~searching)]
    # Powers of two, as a finer cut then never crosses a coarser one.
    cuts = [F.pow(F.lit(2), F.ceil(F.log2(F.greatest(n / BLOCK, F.lit(1.0))))).cast("long") for n in sides]
    grids = stored(met.groupBy("main").agg(cuts[0].alias("rows"), cuts[1].alias("columns")))

    def place(value, count):
        return F.pmod(F.xxhash64(value), F.col(count))

    tiles = F.array_distinct(F.transform("partners", lambda x: place(x, "columns")))
    left = met.where(searching).join(grids, "main").select("*", place("id", "rows").alias("row"), F.explode(tiles).alias("column"))
    left = left.withColumn("partners", F.filter("partners", lambda x: place(x, "columns") == F.col("column")))
    left = left.groupBy("main", "row", "column", "id").agg(F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"))
    right = met.where(~searching).dropDuplicates(["main", "id"]).join(grids, "main")
    right = right.select("main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), place("id", "columns").alias("column"), "id", "partners")
    kind = met.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids, partners = table["id"].to_pylist(), table["partners"].to_pylist()
        sets = shingle_sets(table["text"].combine_chunks())
        place_of = {own: k for k, own in enumerate(ids) if not partners[k]}
        links = [(ids[k], b) for k, others in enumerate(partners) for b in others if alike(sets[k], sets[place_of[b]])]
        kind = table.schema.field("id").type
        return pa.table([pa.array([link[side] for link in links], kind) for side in (0, 1)], ["a", "b"])

    return left.unionAll(right).join(texts, "id").groupBy("main", "row", "column").applyInArrow(compare, f"a {kind}, b {kind}")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of near-duplicate documents for every document.

    Returns ``id_col``, ``n_shingles`` (distinct shingles; a text of fewer than five words is one),
    ``component_id`` (the smallest id that links reach) and ``kept`` (true for that document alone).
    Texts without words, null ones among them, link with nothing.  Rows with equal ids count as
    copies of one document, and a row with a null id is never linked.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    signed = stored(sign_texts(source))
    usable = signed.where("n_shingles > 0 and id is not null")
    groups = stored(usable.groupBy("digest").agg(F.min("id").alias("id")))
    nodes = usable.join(groups.select("id"), "id", "left_semi").select("id", "signature").dropDuplicates(["id"])

    width = 4 * BAND_HASHES
    bands = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * width + 1, F.lit(width)))))
    banded = nodes.select("id", bands.alias("k", "band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = stored(banded.join(crowds, "band"))
    involved = members.groupBy("id").agg(F.sum("crowd").alias("weight"))
    texts = stored(source.join(involved, "id", "left_semi").dropDuplicates(["id"]))
    signatures = stored(nodes.join(involved.select("id"), "id", "left_semi"))

    weighted = members.select("id", "band").join(involved, "id")
    hubs = weighted.groupBy("band").agg(F.max(F.struct("weight", "id")).alias("hub"))
    nearest = weighted.join(hubs, "band").groupBy("id").agg(F.max("hub").alias("hub")).select(F.col("id").alias("a"), F.col("hub.id").alias("b")).where("a <> b")
    links = stored(confirmed(survivors(nearest, signatures), texts))

    placed = members.join(connected_components(links), F.col("id") == F.col("node"), "left")
    placed = stored(placed.select("id", "k", "band", F.coalesce("component", "id").alias("component")))
    met = stored(compare_parts(placed, signatures))
    links = links.unionAll(stored(confirmed_parts(met, texts)))

    components = connected_components(links)
    reached = groups.join(components, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component"))
    own = signed.select("id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("digest")).alias("digest"))
    return own.join(reached, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))
