"""Score texts for toxicity with a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained by FTRL-proximal: every weight has its own learning rate,
and an L1 penalty keeps a weight at zero until the evidence outgrows it.  What is left is short
enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.labelled import held_out, training_texts
from panelflow.llm.texts import ALPHANUMERIC_WORDS, BYTE_CODES, BASE, U, mix, slices, span_hashes, spans

TRAINING_TEXTS = 8_000
EPOCHS = 3
ALPHA, BETA, L2 = 10.0, 1.0, 0.1
# The L1 penalty and the texts that a feature must occur in follow the number of training texts.
L1_SHARE, LEAST_SHARE, LEAST_TEXTS = 1e-3, 1 / 800, 3
FILTER_BITS = 20


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's words, pairs of neighbours and pairs with one word between, and their texts."""
    folded = ALPHANUMERIC_WORDS[data]
    starts, ends, words = spans(folded > 0, bounds)
    hashes = span_hashes(BYTE_CODES[folded], starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
    found, texts = [hashes], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(hashes[:-gap] * U(BASE) + hashes[gap:] + U(gap))[same])
        texts.append(text[gap:][same])
    return np.concatenate(found), np.concatenate(texts)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over texts given by their distinct features: sorted features, their weights, and the bias."""
    names, place, count = np.unique(np.concatenate([*rows, np.zeros(0, U)]), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(x) for x in rows])
    penalty, least = max(2.0, L1_SHARE * len(rows)), max(LEAST_TEXTS, LEAST_SHARE * len(rows))
    rows = [x[count[x] >= least] for x in np.split(place, ends[:-1])] if rows else []
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty, 0.0, (np.sign(z[at]) * penalty - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k], len(names))
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    w = weights(np.arange(len(names) + 1))
    used = np.flatnonzero(w[:-1])
    return names[used], w[used], -best_cut(np.array([w[x].sum() for x in rows]), labels)


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The score that parts the labels with the fewest errors, midway to the next score."""
    if not labels.any():
        return float(scores.max(initial=0.0)) + 1.0
    order = np.argsort(-scores)
    scores, labels = np.append(scores[order], scores.min() - 1.0), labels[order]
    errors = np.cumsum(1 - 2 * labels)
    k = int(np.argmin(np.where(scores[:-1] > scores[1:], errors, np.inf)))
    return float(scores[k] + scores[k + 1]) / 2


def train(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model to the columns ``text`` and ``label`` in one task; the rows must be a bounded sample."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for first, last, data, bounds in slices(batch.column("text")):
                found, text = features(data, bounds)
                order = np.argsort(text, kind="stable")
                rows += [np.unique(x) for x in np.split(found[order], np.searchsorted(text[order], np.arange(1, last - first)))]
        names, w, bias = fit(rows, np.asarray(labels, float))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(names.view(np.int64), 0)), pa.array(np.append(w, bias)), pa.array(np.append(np.zeros(len(w), bool), True))], ["name", "weight", "bias"])

    table = texts.repartition(1).mapInArrow(learn, "name bigint, weight double, bias boolean").toArrow()
    own = table.filter(table["bias"]).column("weight").to_pylist()
    rest = table.filter(pa.compute.invert(table["bias"]))
    return rest["name"].to_numpy().view(U), rest["weight"].to_numpy(), own[0] if own else 0.0


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Probability that each text is toxic.

    Learns from about ``TRAINING_TEXTS`` labelled documents, none of them held out.  Returns
    ``id_col``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).  Null and empty
    texts get the model's base score; equal texts get equal scores.
    """
    names, weights, bias = train(training_texts(docs, labels, label_col, TRAINING_TEXTS, id_col, text_col))
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[names >> U(64 - FILTER_BITS)] = True
        for batch in batches:
            for first, last, data, bounds in slices(batch.column("text")):
                total = np.full(last - first, bias)
                found, text = features(data, bounds)
                hit = np.flatnonzero(likely[found >> U(64 - FILTER_BITS)])
                if len(hit):
                    at = np.minimum(np.searchsorted(names, found[hit]), len(names) - 1)
                    real = names[at] == found[hit]
                    pairs = np.unique(np.stack([text[hit][real], at[real]]), axis=1)
                    np.add.at(total, pairs[0], weights[pairs[1]])
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["id", "score"])

    scored = source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
