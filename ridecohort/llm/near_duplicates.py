"""Near-duplicate documents by bottom-k sketches.

A document is the set of its hashed word shingles, and its sketch the k smallest
hashes of that set: one hash function serves the whole sketch. Inverted lists of
what sketches retain propose pairs, the sketch of a pair's union estimates its
similarity, and the full sets decide.

Two documents whose Jaccard similarity is 0.8 or more share nearly everything
among the smallest hashes of their union, so some three consecutive hashes of
one sketch are consecutive in the other too: always for sets that fit into the
sketch, and but for about one in a million pairs at exactly 0.8 otherwise. The
lists are therefore kept by triples, which common passages alone seldom fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.llm.components import components
from ridecohort.llm.words import NOT_SPACE, Hasher, ngrams
from ridecohort.session import shared_root

SKETCH = 40
LEAST_SIMILARITY = 0.8
ESTIMATE_MARGIN = 0.35
"""A pair is dropped unread only if its estimate is this far below the threshold (over 5 standard errors)."""


def shingle_sets(texts: pa.Array, hasher: Hasher, shingle: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text with fewer words than a shingle has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    for low, high, words in hasher.columns(texts):
        grams = ngrams(words.hashes, shingle).view(np.int64)
        for i in range(high - low):
            start, end = words.first[i], words.first[i + 1]
            if end - start >= shingle:
                yield np.unique(grams[start : end - shingle + 1])
            else:
                yield ngrams(words.hashes[start:end], end - start).view(np.int64) if end > start else grams[:0]


def sketches(documents: DataFrame, shingle: int) -> DataFrame:
    """Set size, 128-bit hash of the whole set, and sketch of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(NOT_SPACE)
        for batch in batches:
            rows = []
            for found in shingle_sets(batch.column(1), hasher, shingle):
                spread = found * np.int64(-7046029254386353131)
                rows.append((len(found), int(found.sum()), int((spread ^ (spread >> 29)).sum()), found[:SKETCH]))
            size, one, two, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_one", "set_two", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_one long, set_two long, sketch array<long>"
    )


def _list_keys(sketch: Column) -> Column:
    """Keys of the inverted lists that a sketch stands in.

    Sets of four and five hashes have too few triples for one to be shared for
    certain; they also stand under each set of all hashes but one.
    """
    triples = F.transform(F.sequence(F.lit(1), F.greatest(F.size(sketch) - 2, F.lit(1))), lambda i: F.xxhash64(F.slice(sketch, i, 3)))
    spared = F.transform(sketch, lambda x: F.xxhash64(F.array_remove(sketch, x)))
    return (
        F.when(F.size(sketch) == 4, F.array_append(triples, F.xxhash64(sketch)))
        .when(F.size(sketch) == 5, F.concat(triples, spared))
        .otherwise(triples)
    )


def _alone(hashes: DataFrame) -> DataFrame:
    """How many hashes of each document no other document has, as ``(doc_id, alone)``; from ``(doc_id, hash)``."""
    holders = hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    return holders.filter("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("alone"))


def _set_hashes(documents: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets of ``documents``, as ``(doc_id, hash)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(NOT_SPACE)
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), hasher, shingle)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc_id)), pa.array(found)], ["doc_id", "hash"])

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, hash long")


def _estimate(one: Column, two: Column) -> Column:
    """Similarity of two sets, estimated on the sketch of their union."""
    union = F.slice(F.array_sort(F.array_union(one, two)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(one, two))) / F.size(union)


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose sizes and sketches allow the similarity."""
    sides = [classes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}")) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.filter(
        (F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
        & (_estimate(F.col("s_a"), F.col("s_b")) >= similarity - ESTIMATE_MARGIN)
    ).select("a", "b")


def _confirmed(pairs: DataFrame, documents: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are as similar as asked."""
    percent = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(NOT_SPACE)
        for batch in batches:
            keep = []
            for one, two in zip(shingle_sets(batch.column(2), hasher, shingle), shingle_sets(batch.column(3), hasher, shingle)):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def _split(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that several components share, and the component with most rows there."""
    sizes = rows.groupBy(key, "component").agg(F.count("*").alias("size"))
    main = F.max_by("component", F.struct("size", "component")).alias("main")
    return sizes.groupBy(key).agg(main, F.count("*").alias("parts")).filter("parts > 1").select(key, "main").checkpoint()


def _apart(listed: DataFrame, found: DataFrame, classes: DataFrame, documents: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Pairs (a, b) in different components that could be as similar as asked, among documents that share a list with another component.

    The full sets are put in order, the rarest shingles first. Two sets that must
    have ``m`` shingles in common have one among the first ``n - m + 1`` of each, n
    being its size. In the many altered copies of one text that lie just below
    the threshold, these first ones are what each has alone, so they are not
    compared with each other.
    """
    component = F.coalesce("component", "doc_id").alias("component")
    placed = listed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", component).checkpoint()
    asked = placed.join(_split(placed, "key"), "key").select("doc_id", "component").distinct().checkpoint()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(asked, "doc_id").dropDuplicates(["doc_id"])
    hashes = _set_hashes(texts, shingle).checkpoint()
    holders = hashes.groupBy("hash").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")).checkpoint()
    alone = holders.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    sizes = (
        asked.join(classes.select("doc_id", F.col("n_shingles").alias("n")), "doc_id")
        .join(alone, "doc_id", "left")
        .select("doc_id", "component", "n", F.coalesce("alone", F.lit(0)).alias("alone"))
        .filter(F.col("n") - F.col("alone") >= similarity * F.col("n") - 1e-6)
    )
    place = F.col("alone") + F.row_number().over(Window.partitionBy("doc_id").orderBy("holders", "hash"))
    first = (
        hashes.join(sizes, "doc_id")
        .join(holders.filter("holders > 1").select("hash", "holders"), "hash")
        .withColumn("place", place)
        .filter(F.col("place") <= F.col("n") * (1 - similarity) + 1 + 1e-6)
        .select("hash", "doc_id", "component", "n", "place")
        .checkpoint()
    )
    first = first.join(_split(first, "hash"), "hash").checkpoint()
    one, two = first.filter("component != main").alias("one"), first.alias("two")
    common = similarity / (1 + similarity) * (F.col("one.n") + F.col("two.n")) - 1e-6
    return (
        one.join(two, "hash")
        .filter("one.component != two.component AND (two.component = two.main OR one.doc_id < two.doc_id)")
        .filter(F.least(F.col("one.n") - F.col("one.place"), F.col("two.n") - F.col("two.place")) + 1 >= common)
        .select(F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 5, similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row per row of
    ``documents``: the number of distinct shingles, the smallest doc_id that links
    lead to, and whether that is the document itself. Words are split at white
    space, and A-Z count as lower case.

    Documents with equal sets form a class first, and only its smallest doc_id goes
    on. In each inverted list every class is then compared with one other only, the
    list's hub. Most of a large group ends up in one component this way. What remains are
    classes that share a list with another component; their full sets are searched for
    every further pair between components. So no link between components is lost, while pairs inside a
    component, whose number is the square of its size, never arise.

    Texts that are null, empty or without words link with nothing. Rows without a
    doc_id have a null component_id and are kept. Rows that repeat a doc_id count as
    one document and must hold the same text. Other columns are ignored. An empty
    table gives an empty result. ``similarity`` must be at least 0.8.
    """
    if not LEAST_SIMILARITY <= similarity <= 1:
        raise ValueError(f"similarity must lie between {LEAST_SIMILARITY} and 1")
    shared_root(documents.sparkSession)
    read = sketches(documents, shingle).checkpoint()
    same = ["n_shingles", "set_one", "set_two"]
    classes = read.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    classes = classes.select("doc_id", *same, "sketch").checkpoint()

    # Every hash that the sketch of a pair's union shares stands in both sketches, so _likely() would refuse all pairs of the rest.
    lonely = _alone(classes.select("doc_id", F.explode("sketch").alias("hash")))
    shared = 1 - F.coalesce("alone", F.lit(0)) / F.size("sketch")
    able = classes.join(lonely, "doc_id", "left").filter(shared >= similarity - ESTIMATE_MARGIN).drop("alone").checkpoint()

    listed = able.select("doc_id", F.explode(F.array_distinct(_list_keys(F.col("sketch")))).alias("key"))
    hubs = listed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last").select("key", "hub")
    listed = listed.join(hubs.checkpoint(), "key").checkpoint()
    tried = _likely(listed.filter("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), able, similarity).checkpoint()
    links = _confirmed(tried, documents, shingle, similarity).distinct().checkpoint()

    apart = _apart(listed, components(links), able, documents, shingle, similarity).join(tried, ["a", "b"], "left_anti")
    more = _confirmed(_likely(apart, able, similarity), documents, shingle, similarity)
    linked = components(links.union(more)).withColumnRenamed("node", "class_id")

    member = classes.select(*same, F.col("doc_id").alias("class_id")).join(linked, "class_id", "left")
    named = member.select(*same, F.coalesce("component", "class_id").alias("component_id"))
    return (
        read.drop("sketch")
        .join(named, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
