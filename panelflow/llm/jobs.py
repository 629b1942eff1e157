"""Jobs that apply one operator each to a whole table of a folder of Parquet tables.

Each takes the session and the folder.  Tokenizer files are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.byte_bpe import encode_texts
from panelflow.llm.byte_quality import score_quality
from panelflow.llm.chats import render_maximal_chats
from panelflow.llm.decontamination import find_benchmark_text
from panelflow.llm.near_duplicates import find_near_duplicates
from panelflow.llm.packing import pack_documents
from panelflow.llm.page_text import extract_page_text
from panelflow.llm.perplexity import filter_by_perplexity
from panelflow.llm.personal_data import find_personal_data, listed
from panelflow.llm.texts import stored
from panelflow.llm.token_records import read_records, write_records
from panelflow.llm.toxicity import score_toxicity
from panelflow.llm.vector_codes import encode_vectors, fit_codebooks
from panelflow.llm.whitening import fit_whitening, identity_error, whiten_vectors

END_OF_TEXT = 2
SEPARATOR = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and language-model verdict for every document."""
    return filter_by_perplexity(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to record files and report what reading them back gives."""
    index = write_records(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), END_OF_TEXT)
    return read_records(index, digests=True)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return find_near_duplicates(table(spark, folder, "documents"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_texts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), digests=True)


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that no longer log continues, rendered as text."""
    return render_maximal_chats(table(spark, folder, "conversations"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_page_text(table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the principal axes of all, one row per axis, with measures of the fit."""
    vectors = table(spark, folder, "embeddings")
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(x)) for x in model.variances / model.total_variance)).cast("array<double>")
    return whiten_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in as few sequences as can be."""
    return pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), SEPARATOR, digests=True)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, with its error, that of all embeddings with its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    codes = stored(encode_vectors(vectors, codebooks, keep=("label",)))
    errors = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
