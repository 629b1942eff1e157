"""Score texts for quality with a small convolutional network over bytes, in NumPy.

Learned filters respond to every run of five bytes.  Chunks of 256 bytes that overlap by half cover
the whole text; each chunk keeps every filter's strongest response, which a logistic layer turns into
log-odds.  A second one turns the chunks' mean, lowest and highest log-odds into
the text's one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelflow.llm.labelled import held_out, training_texts
from panelflow.llm.texts import slices

TRAINING_TEXTS = 3_000
FILTERS, WIDTH, HALF = 16, 5, 128
EPOCHS, RATE, BATCH = 6, 0.01, 64
# Chunks of a training text that one epoch looks at, drawn anew each time; scoring looks at all.
EPOCH_CHUNKS = 8
SLICE = 1 << 15


def convolve(filters: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Every filter's response where ``runs`` holds the bytes at each of its places; never negative."""
    found = np.take(filters[0], runs[0], axis=0)
    own = np.empty_like(found)
    for weights, data in zip(filters[1:], runs[1:]):
        found += np.take(weights, data, axis=0, out=own, mode="clip")
    return np.maximum(found, 0, out=found)


def chunk_maxima(filters: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of every filter in each chunk, and each text's bounds in the chunks."""
    padded = np.append(data, np.zeros(WIDTH - 1, np.uint8))
    found = convolve(filters, [padded[k : len(data) + k] for k in range(WIDTH)])
    n = -(-np.diff(bounds) // HALF)
    chunks = np.append(0, np.cumsum(n))
    if not chunks[-1]:
        return np.zeros((0, FILTERS), np.float32), chunks
    starts = np.repeat(bounds[:-1] - chunks[:-1] * HALF, n) + np.arange(chunks[-1]) * HALF
    most = np.maximum.reduceat(found, starts)
    following = np.arange(1, len(starts) + 1)
    last = chunks[1:][n > 0] - 1
    following[last] = last
    return np.maximum(most, most[following]), chunks


def text_features(odds: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Mean, lowest and highest log-odds of each text's chunks, and 1; an empty text has zeros before the 1."""
    n = np.diff(chunks)
    out, at = np.zeros((len(n), 4)), chunks[:-1][n > 0]
    out[:, 3] = 1
    if len(at):
        out[n > 0, :3] = np.stack([np.add.reduceat(odds, at) / n[n > 0], np.minimum.reduceat(odds, at), np.maximum.reduceat(odds, at)], axis=1)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_filters(texts: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filters and the logistic layer (its bias last), trained by Adam on chunks with their texts' labels."""
    draw = np.random.default_rng(0)
    model = [draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.append(draw.normal(0, 0.1, FILTERS), 0).astype(np.float32)]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in model]
    size, step = 2 * HALF, 0
    for _ in range(EPOCHS):
        picked = [(k, int(at)) for k, x in enumerate(texts) if x for at in HALF * draw.integers(0, -(-len(x) // HALF), min(EPOCH_CHUNKS, -(-len(x) // size)))]
        draw.shuffle(picked)
        for first in range(0, len(picked), BATCH):
            own = picked[first : first + BATCH]
            rows = np.zeros((len(own), size + WIDTH - 1), np.uint8)
            blank = np.zeros((len(own), size), bool)
            for k, (text, at) in enumerate(own):
                piece = np.frombuffer(texts[text][at : at + size], np.uint8)
                rows[k, : len(piece)], blank[k, len(piece) :] = piece, True
            found = convolve(model[0], [rows[:, k : k + size] for k in range(WIDTH)])
            found[blank] = 0
            place = found.argmax(axis=1)
            most = np.take_along_axis(found, place[:, None], axis=1)[:, 0]
            slope = (sigmoid(most @ model[1][:-1] + model[1][-1]) - labels[[k for k, _ in own]]) / len(own)
            back = slope[:, None] * model[1][:-1] * (most > 0)
            slopes = [np.zeros_like(model[0]), np.append(slope @ most, slope.sum()).astype(np.float32)]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (np.take_along_axis(rows, place + k, axis=1), np.arange(FILTERS)), back)
            step += 1
            for x, d, (m, v) in zip(model, slopes, moments):
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                x -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model[0], model[1]


def fit_last(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - labels) + 0.1 * w)
    return w


def train(texts: DataFrame) -> list[np.ndarray]:
    """Fit the network to the columns ``text`` and ``label`` in one task; the rows must be a bounded sample."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(x["text"].encode("utf-8", "replace"), x["label"]) for batch in batches for x in batch.to_pylist()]
        if not columns:
            return
        own, labels = [x for x, _ in columns], np.array([y for _, y in columns], float)
        filters, layer = fit_filters(own, labels)
        last = [text_features(most @ layer[:-1] + layer[-1], chunks) for _, _, data, bounds in slices(pa.array(own, pa.binary()).cast(pa.string()), SLICE) for most, chunks in [chunk_maxima(filters, data, bounds)]]
        head = fit_last(np.concatenate([*last, np.zeros((0, 4))]), labels)
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float64).ravel().tolist() for x in (filters, layer, head)])], ["weights"])

    found = [np.array(r["weights"]) for r in texts.repartition(1).mapInArrow(learn, "weights array<double>").collect()]
    # Without a labelled text all weights are zero and every score is a half.
    filters, layer, head = found or (np.zeros(WIDTH * 256 * FILTERS), np.zeros(FILTERS + 1), np.zeros(4))
    return [filters.astype(np.float32).reshape(WIDTH, 256, FILTERS), layer.astype(np.float32), head]


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  threshold: float = 0.3, keep: Sequence[str] = ()) -> DataFrame:
    """Probability that each text is of good quality.

    Learns from about ``TRAINING_TEXTS`` labelled documents, none of them held out.  Returns
    ``id_col``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).  Null
    and empty texts get one fixed score, as do all where no labelled text can be learnt from; equal texts get equal scores.  Columns named in ``keep`` are
    passed through in a struct ``kept``, so that callers need no join to get back to their rows.
    """
    filters, layer, head = train(training_texts(docs, labels, label_col, TRAINING_TEXTS, id_col, text_col))
    passed = [F.struct(*(docs[x] for x in keep)).alias("kept")] if keep else []
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), *passed)
    carried = [x for x in source.columns if x != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in slices(batch.column("text"), SLICE):
                most, chunks = chunk_maxima(filters, data, bounds)
                own = sigmoid(text_features(most @ layer[:-1] + layer[-1], chunks) @ head)
                yield pa.RecordBatch.from_arrays([*(batch.column(x).slice(first, last - first) for x in carried), pa.array(own)], [*carried, "score"])

    scored = source.mapInArrow(score, StructType([source.schema[x] for x in carried]).add("score", "double"))
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *carried[1:])
