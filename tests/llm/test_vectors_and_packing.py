"""Operators on vectors, and packing, against brute force on small rows with odd cases."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from panelflow.llm import packing, vector_codes, whitening

# Invented names that an operator might use itself.
EXTRA = "code string, error string, position string, part string, place string, value string, length string, whitened string"
VECTORS = f"vec_id long, embedding array<float>, label int, {EXTRA}"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: a third are one and the same, and some cannot be used."""
    draw = np.random.default_rng(3)
    rows = [draw.normal(size=6) * [3, 2, 1, 0.5, 0.25, 0] for _ in range(60)] + [np.arange(6) / 4] * 40
    rows = [[float(np.float32(x)) for x in row] for row in rows]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0] * 7]
    rows = [(k % 97, x, k % 3 or None, *["x"] * 8) for k, x in enumerate(rows + odd)]
    return spark.createDataFrame(rows, VECTORS).repartition(5).cache(), rows[:100]


def test_whitened_vectors_have_unit_covariance(vectors):
    df, rows = vectors
    model = whitening.fit_whitening(df)
    got = whitening.whiten_vectors(df, model).collect()
    steps = np.floor(64 * np.array([x[1] for x in rows]))
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    assert model.count == len(got) == 100
    rank = len(model.variances)
    assert rank == int((values > 1e-9 * values[0]).sum())
    np.testing.assert_allclose(model.variances, values[:rank], rtol=1e-9)
    np.testing.assert_allclose(np.cov(np.array([r["whitened"] for r in got]).T, bias=True), np.eye(rank), atol=1e-9)
    assert whitening.identity_error(df, model) < 1e-9
    off = 100 * steps - steps.sum(0)
    assert sorted(r["deviation"] for r in got) == sorted((off**2).sum(1).astype(int).tolist())


@pytest.mark.parametrize("size", [1, 2, 7, 20])
def test_principal_axes_rebuild_the_matrix(size):
    part = np.random.default_rng(size).normal(size=(size, max(1, size - 3)))
    values, axes = whitening.principal_axes(part @ part.T)
    np.testing.assert_allclose((axes * values) @ axes.T, part @ part.T, atol=1e-12 * size)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("kept", ["vec_id < 0", "embedding is null", "vec_id = 63"])
def test_vectors_without_variance(vectors, kept):
    df = vectors[0].where(kept)
    model = whitening.fit_whitening(df)
    assert len(model.variances) == 0 and whitening.identity_error(df, model) == 0
    assert all(r["whitened"] == [] for r in whitening.whiten_vectors(df, model).collect())
    codebooks = vector_codes.fit_codebooks(df)
    assert all(r["error"] == 0 for r in vector_codes.encode_vectors(df, codebooks).collect())


def test_codes_match_brute_force(vectors):
    df, rows = vectors
    got = vector_codes.fit_codebooks(df, parts=4, entries=9, rounds=3)
    steps = np.pad(np.floor(256 * np.array([x[1] for x in rows])), ((0, 0), (0, 2))).reshape(100, 4, 2).astype(int)
    first = sorted(range(100), key=lambda k: (rows[k][0], rows[k][1]))[:9]
    books = steps[first].transpose(1, 0, 2).copy()
    for turn in range(4):
        squares = ((steps[:, :, None] - books) ** 2).sum(3)
        code = squares.argmin(2)
        for position, entry in np.ndindex(4, 9) if turn < 3 else ():
            near = steps[code[:, position] == entry, position]
            if len(near):
                books[position, entry] = near.sum(0) // len(near)
    assert (got == books).all()
    codes = vector_codes.encode_vectors(df, got, keep=("label",)).collect()
    want = [(x[0], x[2], bytes(c.tolist()), int(e)) for x, c, e in zip(rows, code, squares.min(2).sum(1))]
    assert sorted(map(repr, ((r["vec_id"], r["label"], bytes(r["code"]), r["error"]) for r in codes))) == sorted(map(repr, want))


def test_decoded_vectors_are_as_far_as_the_error_says(vectors):
    df, _ = vectors
    codebooks = vector_codes.fit_codebooks(df, parts=3)
    codes = vector_codes.encode_vectors(df, codebooks, keep=("embedding",))
    for r in vector_codes.decode_vectors(codes, codebooks, 6).collect():
        assert ((np.floor(256 * np.array(r["embedding"])) - 256 * np.array(r["decoded"])) ** 2).sum() == r["error"]


def placed(counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Offset and length of every planned piece by sequence."""
    out, seen = {}, np.zeros(len(counts), int)
    runs = packing.plan_sequences(counts)
    for k, (length, first, times, sequence, offset) in enumerate(runs.tolist()):
        assert first == seen[length]
        last = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else counts[length]
        for nth in range(last - first):
            out.setdefault(sequence + nth // times, []).append((offset + nth % times * length, length))
        seen[length] = last
    assert (seen == counts).all()
    return out


@pytest.mark.parametrize("lengths,best", [
    ([60, 40, 30, 30, 40], 2), ([50, 25, 15, 10], 1), ([100, 100], 2), ([70] * 5, 5), ([1] * 250, 3), ([34, 33, 33] * 7, 7),
    ([90, 80, 20, 5, 5], 2), ([], 0), ([60, 20, 20] * 3 + [50, 50], 4),
])
def test_plans_fill_gaps_exactly(lengths, best):
    sequences = placed(np.bincount(lengths, minlength=101))
    assert len(sequences) == best
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(pieces[-1]) <= 100


def test_random_plans_place_every_piece_once():
    draw = np.random.default_rng(1)
    for _ in range(30):
        lengths = draw.integers(1, 101, draw.integers(1, 400)) // draw.integers(1, 4) + 1
        sequences = placed(np.bincount(np.minimum(lengths, 100), minlength=101))
        assert all(sum(max(x)) == sum(n for _, n in x) <= 100 for x in sequences.values())


def test_packed_documents_round_trip(spark):
    """Made-up texts: null, empty, far longer than a sequence, and many copies."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "word " * 500, *("two words" for _ in range(30)), *(" ".join(["many"] * k) for k in range(1, 40))]
    rows = [(k if k != 5 else None, x, "x", "y") for k, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, ids string").repartition(4)
    pieces = packing.pack_documents(docs, path, 0, size=64)
    got, sequences = pieces.collect(), {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(pieces).collect()}
    whole = Tokenizer.from_file(path)
    want = {k: [*whole.encode(x or "", add_special_tokens=False).ids, 0] for k, x, *_ in rows}
    for r in got:
        assert r["ids"] == want[r["doc_id"]][r["start"] : r["start"] + r["length"]] == sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
    total = sum(map(len, want.values()))
    assert sum(r["length"] for r in got) == total == sum(map(len, sequences.values()))
    assert len(sequences) == -(-total // 64)
    digests = packing.pack_documents(docs, path, 0, size=64, digests=True).collect()
    assert sorted(r["ids_crc32"] for r in digests) == sorted(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in got)
    assert packing.pack_documents(docs.where("doc_id < 0"), path, 0).count() == 0
