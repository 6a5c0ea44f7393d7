"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST_SAMPLED, PIECES = 50_000, 10


def fold(folds: int) -> Column:
    """The fold of a document, from 0: the CRC-32 of its doc_id's text modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sampled_text(text: Column) -> Column:
    """A text of up to ``LONGEST_SAMPLED`` characters; of a longer one, so many characters from all over it.

    These are ``PIECES`` equally long pieces, one at a random place in each of as many equal parts of the text, the same
    ones at every run.
    """
    length, size = F.length(text), LONGEST_SAMPLED // PIECES
    part = F.greatest(F.floor(length / PIECES), F.lit(size))
    starts = [part * i + F.pmod(F.xxhash64(length, F.lit(i)), part - size + 1) + 1 for i in range(PIECES)]
    return F.when(length <= LONGEST_SAMPLED, text).otherwise(F.concat_ws(" ", *(F.substring(text, start.cast("int"), size) for start in starts)))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str, object]]:
    """Up to ``rows`` pairs of text and label, the same ones at every run.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left out.
    Long texts are shortened as in :func:`sampled_text`. The chosen ids, a list of known length, go to the
    documents, so these are not shuffled.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .select("doc_id", "label")
        .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "label")
        .limit(rows)
    )
    texts = documents.filter("text IS NOT NULL").select("doc_id", sampled_text(F.col("text")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "text")
    return [(r["text"], r["label"]) for r in found.select("doc_id", "text", "label").collect()]


def sample_of_each(documents: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str, object]]:
    """Up to ``rows`` pairs of text and label for every label there is, however rare, the same ones at every run.

    ``labels`` and long texts are as in :func:`labelled_sample`.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    marked = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    counts = marked.groupBy("label").agg(F.count("*").alias("n"))
    # about twice as many rows as needed, so that few are ranked however many a label has
    share = F.pmod(order, F.lit(1 << 40)) / (1 << 40)
    few = marked.join(F.broadcast(counts), "label").filter(share * F.col("n") <= 2 * rows + 20)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.pmod(order, F.lit(1 << 40)), "doc_id"))
    chosen = few.withColumn("rank", rank).filter(F.col("rank") <= rows).select("doc_id", "label")
    texts = documents.filter("text IS NOT NULL").select("doc_id", sampled_text(F.col("text")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "label", "text")
    return [(r["text"], r["label"]) for r in found.select("doc_id", "text", "label").collect()]
