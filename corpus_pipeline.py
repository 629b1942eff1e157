"""Turn raw documents into clean token ids, one stored table per stage.

Poor texts go first, then all but one document of each group of near duplicates and every document
that holds benchmark text.  Personal data is masked in what is left, which is then encoded.
The first stage numbers the rows; later ones join on that number, as ids may be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.byte_bpe import encode_texts
from panelflow.llm.byte_quality import score_quality
from panelflow.llm.decontamination import find_benchmark_text
from panelflow.llm.jobs import table, tokenizer
from panelflow.llm.near_duplicates import find_near_duplicates
from panelflow.llm.personal_data import find_personal_data, masked_text
from panelflow.llm.texts import stored


ROW_KEY = "corpus_row_key"
SPANS = "corpus_spans"


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    good = score_quality(docs, table(spark, folder, "labels"), keep=docs.columns).where("predicted = 1")
    return good.select("kept.*").withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    gone = find_near_duplicates(docs, ROW_KEY).where("not kept")
    return docs.join(gone.select(ROW_KEY), ROW_KEY, "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    hit = find_benchmark_text(docs, table(spark, folder, "benchmark"), ROW_KEY).where("contaminated")
    return docs.join(hit.select(ROW_KEY), ROW_KEY, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind."""
    found = find_personal_data(docs, ROW_KEY).where("size(spans) > 0").select(ROW_KEY, F.col("spans").alias(SPANS))
    masked = F.when(F.col(SPANS).isNotNull(), masked_text(F.col("text"), F.col(SPANS))).otherwise(F.col("text"))
    joined = docs.join(found, ROW_KEY, "left").withColumn("text", masked).withColumn("n_chars", F.char_length("text").cast("long"))
    return joined.drop(SPANS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return encode_texts(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each stage's result."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
