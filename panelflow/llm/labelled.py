"""Training rows for the classifiers: labelled documents, never those held out for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PARTS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels of about ``most`` labelled documents, spread evenly over all that may be learnt from.

    Rows without a text, id or label are left out.
    """
    usable = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    usable = usable.where(~held_out(F.col("id")))
    share = most / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < int(min(1.0, share) * 1_000_003))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
