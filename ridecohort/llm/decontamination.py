"""Benchmark passages in a corpus, found by winnowing.

The fingerprints of a text are the smallest hash of 6 consecutive words in every
window of 5 such hashes. A window spans 10 words, so two texts that share 10
consecutive words share the fingerprint of that window. Fingerprints are matched
first; a match is then extended to the whole span, and spans to the hit words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecohort.llm.words import ALPHANUMERIC, Hasher, ngrams

SPAN_WORDS = 10
GRAM_WORDS = 6
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 20_000_000
"""The benchmark is searched for in blocks of at most this many items and characters."""


class Block(NamedTuple):
    """Spans of benchmark items by hash: those of ``SPAN_WORDS`` words, and whole shorter items by length."""

    fingerprints: np.ndarray
    spans: dict[int, tuple[np.ndarray, np.ndarray]]


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """The fingerprint of every run of ``SPAN_WORDS`` words."""
    grams = ngrams(hashes, GRAM_WORDS)
    count = max(len(hashes) - SPAN_WORDS + 1, 0)
    least = grams[:count].copy()
    for i in range(1, SPAN_WORDS - GRAM_WORDS + 1):
        np.minimum(least, grams[i : i + count], out=least)
    return least


def _block(items: list[int], texts: list[str]) -> Block:
    """``items`` number the texts; an item may have several."""
    hasher, prints, spans = Hasher(ALPHANUMERIC), [], {}
    for low, high, words in hasher.columns(pa.array(texts, pa.string())):
        for i in range(high - low):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            if len(own):
                length = min(len(own), SPAN_WORDS)
                found = ngrams(own, length)
                spans.setdefault(length, []).append((found, np.full(len(found), items[low + i])))
                prints.append(_fingerprints(own))
    by_length = {}
    for length, parts in spans.items():
        hashes, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        by_length[length] = hashes[order], owner[order]
    return Block(np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64), by_length)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Positions of the values that the sorted ``known`` holds."""
    if not len(known) or not len(values):
        return np.zeros(0, np.int64)
    marks = np.zeros(1 << 20, bool)
    marks[known >> np.uint64(44)] = True
    maybe = np.flatnonzero(marks[values >> np.uint64(44)])
    near = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
    return maybe[known[near] == values[maybe]]


def _hits(words, block: Block) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """First words of the spans that items share with the texts, their length, and the number of each one's item."""
    for length, (known, owner) in block.spans.items():
        hashes = ngrams(words.hashes, length)
        if length == SPAN_WORDS:
            at = _among(_fingerprints(words.hashes), block.fingerprints)
            at = at[_among(hashes[at], known)]
        else:
            at = _among(hashes, known)
        text = np.searchsorted(words.first, at, "right")
        at = at[at + length <= words.first[np.minimum(text, len(words.first) - 1)]]
        low, high = np.searchsorted(known, hashes[at], "left"), np.searchsorted(known, hashes[at], "right")
        each = high - low
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        yield np.repeat(at, each), length, owner[np.repeat(low, each) + within]


def _runs(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [{"first": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    """Item ids, as text, and texts of the benchmark, one bounded block after the other."""
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    rows = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    for item_id, text in rows.toLocalIterator():
        if ids and (len(ids) >= BLOCK_ITEMS or size + len(text) > BLOCK_CHARS):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text)
    yield ids, texts


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    Returns ``(doc_id, n_words, hits, items)``, one row per row of ``documents``:
    the number of words, the runs of hit words as ``(first, end)`` in order, and the
    ids of the items found, as text in ascending order. A word is a run of letters
    and digits; A-Z count as lower case. A word is hit if it lies in any 10
    consecutive words that the item and the document share; an item of fewer words must
    occur whole.

    The benchmark goes to the tasks in blocks of bounded size, and the documents are read once for each
    block: benchmarks are small, and nearly always one block holds them all.
    Null texts have no words. Items without an id or a text are ignored, and items that repeat an id count as
    one with several texts. Rows that repeat a doc_id are returned each. Other columns are ignored.
    """
    spark = documents.sparkSession
    parts = []
    for ids, texts in benchmark_blocks(benchmark):
        names = sorted(set(ids))
        number = {name: i for i, name in enumerate(names)}
        shared = spark.sparkContext.broadcast((names, _block([number[x] for x in ids], texts)))

        def read(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, block = shared.value
            hasher = Hasher(ALPHANUMERIC)
            for batch in batches:
                counts = np.zeros(batch.num_rows, np.int64)
                runs: list[list[dict]] = [[]] * batch.num_rows
                items: list[list[str]] = [[]] * batch.num_rows
                for low, high, words in hasher.columns(batch.column(1)):
                    counts[low:high] = np.diff(words.first)
                    covered, owners = np.zeros(len(words.hashes) + 1, np.int64), []
                    for at, length, owner in _hits(words, block):
                        np.add.at(covered, at, 1)
                        np.add.at(covered, at + length, -1)
                        owners.append(np.stack([np.searchsorted(words.first, at, "right") - 1, owner]))
                    found = np.unique(np.concatenate(owners, axis=1), axis=1) if owners else np.zeros((2, 0), np.int64)
                    hit = np.cumsum(covered)[:-1] > 0
                    for i in np.unique(found[0]):
                        runs[low + i] = _runs(hit[words.first[i] : words.first[i + 1]])
                        items[low + i] = [names[n] for n in found[1][found[0] == i]]
                kinds = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts), pa.array(runs, kinds[0]), pa.array(items, kinds[1]), batch.column(2)],
                    ["doc_id", "n_words", "hits", "items", "key"],
                )

        parts.append(
            documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(
                read, "doc_id long, n_words long, hits array<struct<first:long,end:long>>, items array<string>, key long"
            )
        )
    if len(parts) == 1:
        return parts[0].drop("key")
    return _united(parts)


def _united(parts: list[DataFrame]) -> DataFrame:
    """The first block's row of each document, with what the other blocks found added.

    Rows are told apart by ``key``, a hash of id and text, so those without an id keep what is theirs.
    """
    others = parts[1]
    for part in parts[2:]:
        others = others.union(part)
    others = (
        others.filter(F.size("items") > 0)
        .groupBy("key")
        .agg(F.flatten(F.collect_set("hits")).alias("more_hits"), F.flatten(F.collect_set("items")).alias("more_items"))
    )
    runs = "array<struct<first:long,end:long>>"
    # a run that starts inside the last one, or right behind it, lengthens it
    merged = F.aggregate(
        F.array_sort(F.concat("hits", F.coalesce("more_hits", F.array().cast(runs)))),
        F.array().cast(runs),
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= run["first"]),
            F.array_append(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.struct(
                    F.try_element_at(done, F.lit(-1))["first"].alias("first"),
                    F.greatest(F.try_element_at(done, F.lit(-1))["end"], run["end"]).alias("end"),
                ),
            ),
        ).otherwise(F.array_append(done, run)),
    )
    items = F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))
    return parts[0].join(others, "key", "left").select("doc_id", "n_words", merged.alias("hits"), items.alias("items"))
