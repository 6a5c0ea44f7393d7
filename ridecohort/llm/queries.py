"""The operators applied to the tables of a folder, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.llm.decontamination import benchmark_hits
from ridecohort.llm.embedding_duplicates import embedding_duplicates
from ridecohort.llm.fingerprints import compare_with_edits
from ridecohort.llm.infilling import fill_in_middle, restored
from ridecohort.llm.language import identify_languages, language_weights
from ridecohort.llm.language_model import score_documents
from ridecohort.llm.near_duplicates import near_duplicates
from ridecohort.llm.packing import pack_documents
from ridecohort.llm.quality import ACCEPTED, quality_weights, score_quality
from ridecohort.llm.repeated_passages import remove_repeated_passages
from ridecohort.llm.samples import fold
from ridecohort.llm.toxicity import score_toxicity, toxicity_model
from ridecohort.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the passages that an earlier document holds, and the spans cut out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).withColumn("changed", F.size("removed") > 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document; every fourth fold is held out from training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(4) == 2
    weights = quality_weights(documents, _table(spark, data_dir, "labels").filter(~held_out))
    scored = score_quality(documents, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; every third fold is held out from training."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    languages, weights = language_weights(documents, documents.filter(~held_out))
    found = identify_languages(documents, languages, weights)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(10) == 0
    found = score_documents(documents, documents.filter(~held_out))
    return found.withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; every fourth fold is held out from training."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(4) == 2
    scored = score_toxicity(documents, toxicity_model(documents, _table(spark, data_dir, "labels").filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent fingerprints of every document and of an edited form, and how alike they are."""
    return compare_with_edits(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.93 or more."""
    return embedding_duplicates(_table(spark, data_dir, "embeddings"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as the hash of the rearranged text and of what it restores to."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    text = restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding on the eight leading components, each scaled to variance 1."""
    return whiten(_table(spark, data_dir, "embeddings"))
