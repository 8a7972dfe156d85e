"""The corpus jobs over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.fill_in_middle import fill_in_middle, restored
from railpulse.llm.fingerprints import edited_fingerprints
from railpulse.llm.language_model import log_probabilities
from railpulse.llm.line_dedup import repeated_lines
from railpulse.llm.main_text import main_texts
from railpulse.llm.mixing import mixed
from railpulse.llm.near_duplicates import near_duplicates
from railpulse.llm.packing import packed
from railpulse.llm.sharding import sharded
from railpulse.llm.tables import read
from railpulse.llm.topk_search import top_k
from railpulse.llm.toxicity import REJECTED_SCORE, label_model, toxicity
from railpulse.llm.vector_duplicates import near_duplicate_vectors


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component on four-word shingles, and whether it is the one kept."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never sees the labels of a held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read(spark, data_dir, "documents")
    model = label_model(documents, read(spark, data_dir, "labels").where(~held_out))
    scored = toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECTED_SCORE).cast("int").alias("predicted")
    )


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document."""
    return edited_fingerprints(read(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of sources weighted by the square root of their size."""
    return mixed(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near-equal bytes."""
    found = sharded(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    return packed(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product with each fiftieth one."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    found = main_texts(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, by a model that never reads a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = log_probabilities(read(spark, data_dir, "documents"), ~held_out)
    return found.withColumn("held_out", held_out)


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document and whether it stays or repeats an earlier one."""
    return repeated_lines(read(spark, data_dir, "documents"))


def line_infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut by lines into a fill-in-middle example, with digests of the example and the text rebuilt from it."""
    found = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("example.output"), F.col("example.form")
    return found.select(
        "doc_id",
        "example.n",
        "example.form",
        "example.prefix_chars",
        "example.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.9 or more, its component, and whether it is the one kept."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))
