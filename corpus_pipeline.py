"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored and read again as the next stage's ``docs``. All stages but the last return
the columns of the ``documents`` table and ``row_key``, which no two rows share. Rows are
compared and removed by that key, so each is judged by its own text even if its doc_id is
null or stands in several rows. Other columns are passed on as they are, but for one named ``row_key``,
which is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.llm.decontamination import benchmark_hits
from ridecohort.llm.near_duplicates import near_duplicates
from ridecohort.llm.packing import pack_documents
from ridecohort.llm.quality import ACCEPTED, quality_weights, score_quality
from ridecohort.llm.queries import tokenizer_path
from ridecohort.llm.repeated_passages import remove_repeated_passages
from ridecohort.session import fresh_dir, stored

KEY = "row_key"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, in the order of doc_id, nulls last; it holds once the rows are stored."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(KEY, F.monotonically_increasing_id())


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with stored keys: those of the stage before, if there was one."""
    return docs if KEY in docs.columns else stored(_numbered(docs), "numbered")


def _by_key(docs: DataFrame) -> DataFrame:
    """Keys and texts, for operators that tell rows apart by doc_id."""
    return docs.select(F.col(KEY).alias("doc_id"), "text")


def _packed(docs: DataFrame) -> DataFrame:
    """Keys and texts, and everything else in one column ``row``, so that no operator's own columns can clash with it."""
    return docs.select(F.col(KEY).alias("doc_id"), "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys ``rejected`` holds as doc_id."""
    return docs.join(rejected.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(*docs.columns)


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, accepts."""
    weights = quality_weights(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    numbered = _numbered(docs)
    scored = score_quality(_packed(numbered), weights).filter(F.col("score") >= ACCEPTED)
    return scored.select("text", "row.*").select(*numbered.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of every group of near duplicates."""
    docs = _keyed(docs)
    return _without(docs, near_duplicates(_by_key(docs)).filter("NOT kept"))


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing else go."""
    docs = _keyed(docs)
    cut = remove_repeated_passages(_packed(docs))
    emptied = (F.size("removed") > 0) & (F.trim("text") == "")
    left = cut.filter(~F.coalesce(emptied, F.lit(False))).select("text", "row.*")
    return left.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def decontamination_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    docs = _keyed(docs)
    return _without(docs, benchmark_hits(_by_key(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")).filter(F.size("items") > 0))


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``; what the last one returns.

    Stage outputs are stored in a new folder below ``spark.checkpoint.dir``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
