"""Removal of passages that an earlier document, or an earlier part of the same one, already holds.

A passage is any run of ``least_words`` words, wherever it begins; what is cut out of a
text is all that its repeated passages cover, so the whole of every longer run too. Words are
compared by their letters and digits in lower case, whatever stands between them.

Whole texts that are copies are settled first. Each passage has a fingerprint, the smallest hash of the
shorter runs of words in it, which neighbouring passages mostly have in common. Fingerprints are grouped over the whole table
next; only the passages whose fingerprint occurs again are then grouped themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecohort.llm.words import ALPHANUMERIC, Hasher, Words, mix, ngrams, text_bytes
from ridecohort.session import shared_root, stored

LEAST_WORDS = 20

_SPANS = "array<struct<start:long,end:long>>"


def _passages(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every passage: its first word, its text, its fingerprint, and the word where that was found."""
    size = max(1, least_words // 2)
    grams = ngrams(words.hashes, size)
    count = max(len(words.hashes) - least_words + 1, 0)
    least, place = grams[:count].copy(), np.arange(count)
    for i in range(1, least_words - size + 1):
        less = np.flatnonzero(grams[i : i + count] < least)
        least[less], place[less] = grams[less + i], less + i
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:count]
    first = np.flatnonzero(np.arange(count) + least_words <= words.first[text + 1])
    return first, text[first], least[first], place[first]


def fingerprints(documents: DataFrame, least_words: int) -> DataFrame:
    """``(digest, doc_id, text_id, twice)`` for ``(doc_id, text, text_id)``: the fingerprints of each text's passages, and whether the text has them at several places."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(ALPHANUMERIC)
        for batch in batches:
            for low, _, words in hasher.columns(batch.column(1)):
                _, text, least, place = _passages(words, least_words)
                new = np.flatnonzero(np.diff(place, prepend=-1))
                order = new[np.lexsort((least[new], text[new]))]
                same = (np.diff(least[order]) == 0) & (np.diff(text[order]) == 0)
                first = np.flatnonzero(np.concatenate([[True], ~same])[: len(order)])
                twice = np.diff(first, append=len(order)) > 1
                own = pa.array(low + text[order[first]])
                columns = [pa.array(least[order[first]].view(np.int64)), batch.column(0).take(own), batch.column(2).take(own), pa.array(twice)]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "text_id", "twice"])

    return documents.mapInArrow(read, "digest long, doc_id long, text_id long, twice boolean")


def occurrences(documents: DataFrame, least_words: int) -> DataFrame:
    """Passages with one of their text's ``digests``, as ``(passage, doc_id, word, first)``: the word each begins with, and that of its first occurrence in the same text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(ALPHANUMERIC)
        for batch in batches:
            asked = batch.column(2)
            bounds = np.concatenate([[0], np.cumsum(asked.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            digests = asked.flatten().to_numpy().view(np.uint64)
            for low, high, words in hasher.columns(batch.column(1)):
                begin, text, least, _ = _passages(words, least_words)
                of_text = np.repeat(np.arange(high - low), np.diff(bounds[low : high + 1]))
                known = mix(digests[bounds[low] : bounds[high]] + mix(of_text))
                again = np.isin(mix(least + mix(text)), known)
                begin, text = begin[again], text[again]
                passage, word = ngrams(words.hashes, least_words)[begin].view(np.int64), (begin - words.first[text]).astype(np.int32)
                order = np.lexsort((passage, text))
                new = np.concatenate([[True], (np.diff(passage[order]) != 0) | (np.diff(text[order]) != 0)])[: len(order)]
                first = np.empty_like(word)
                first[order] = word[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
                columns = [pa.array(passage), batch.column(0).take(pa.array(low + text)), pa.array(word), pa.array(first)]
                yield pa.RecordBatch.from_arrays(columns, ["passage", "doc_id", "word", "first"])

    return documents.mapInArrow(read, "passage long, doc_id long, word int, first int")


def _later_copies(documents: DataFrame) -> DataFrame:
    """The doc_ids of texts that a smaller doc_id has word for word."""
    text = ["text_id", "other_id"]
    rows = documents.select("doc_id", "text_id", F.xxhash64(F.lit(1), "text").alias("other_id"))
    kept = stored(rows.groupBy(*text).agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last")).filter("kept < last").drop("last"), "copied")
    return rows.join(kept, text).filter("doc_id > kept").select("doc_id").distinct()


def _cut(text: bytes, spans: list[dict]) -> tuple[str, list[dict]]:
    """The text without the spans, and these merged and counted in characters."""
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept, removed, at, chars = [], [], 0, 0
    for start, end in merged:
        before, inside = text[at:start].decode(), text[start:end].decode()
        kept.append(before)
        removed.append({"start": chars + len(before), "end": chars + len(before) + len(inside)})
        at, chars = end, removed[-1]["end"]
    return "".join(kept) + text[at:].decode(), removed


def _word_spans(texts: pa.Array, asked: list[list[dict]], least_words: int) -> Iterator[list[dict]]:
    """Spans of words as spans of bytes of each text; a span ends where the next word starts, or with the text."""
    _, bounds = text_bytes(texts)
    for low, high, words in Hasher(ALPHANUMERIC).columns(texts):
        for i in range(low, high):
            start = words.start[words.first[i - low] : words.first[i - low + 1]] - (bounds[i] - bounds[low])
            start = np.append(start, bounds[i + 1] - bounds[i])
            count = len(start) - 1
            spans = [(0, count) if s["end"] < 0 else (s["start"], s["end"]) for s in asked[i]]
            yield [{"start": int(start[a]), "end": int(start[b])} for a, b in spans if count >= least_words]


def remove_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Cut out of each text what is a repetition of an earlier ranked passage.

    Returns the columns of ``documents`` with ``text`` replaced, and ``removed``:
    the cut spans as character positions ``(start, end)`` in the original text, in
    order and without overlap, empty if nothing was cut. Occurrences rank by
    doc_id, then by position, so the smallest doc_id keeps its passage. Where a passage
    overlaps its own repetition, only what follows it is cut.

    A text that is null, or has fewer than ``least_words`` words, stays as it is; so do rows without a
    doc_id, whose passages don't count as occurrences either. Rows that repeat a
    doc_id must hold the same text and are treated alike. A text may end up empty. Other columns are passed on, but for an input
    column named ``removed``, which is replaced. An empty table gives an empty result.
    """
    shared_root(documents.sparkSession)
    ranked = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id"))
    copies = stored(_later_copies(ranked), "copies")

    # Texts that are copies of one another count as one here: a fingerprint repeats if different texts have it, or one has it twice.
    prints = fingerprints(ranked, least_words)
    ends = prints.groupBy("digest").agg(F.min("text_id").alias("one"), F.max("text_id").alias("other"), F.max("twice").alias("twice"))
    again = prints.join(stored(ends.filter("one < other OR twice").select("digest"), "repeated"), "digest")
    asked = again.groupBy("doc_id").agg(F.collect_set("digest").alias("digests")).join(copies, "doc_id", "left_anti")
    found = stored(occurrences(ranked.select("doc_id", "text").join(asked, "doc_id"), least_words), "passages")

    # Stored, so that a join can deal the rows of one frequent passage to several tasks.
    shared = found.groupBy("passage").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last"))
    shared = stored(shared.filter("earliest < last").select("passage", "earliest"), "shared")
    after = F.when(F.col("earliest") < F.col("doc_id"), F.col("word")).when(F.col("word") > F.col("first"), F.greatest("word", F.col("first") + least_words))
    spans = (
        found.join(shared, "passage", "left")
        .select("doc_id", after.alias("start"), (F.col("word") + least_words).alias("end"))
        .filter("start < end")
        .union(copies.select("doc_id", F.lit(0), F.lit(-1)))  # all words
        .groupBy(F.col("doc_id").alias("ranked_id"))
        .agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    )
    kept = documents.drop("removed")
    schema = StructType(kept.schema.fields + StructType.fromDDL(f"removed {_SPANS}").fields)
    place = kept.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            removed: list[list[dict]] = [[]] * len(texts)
            some = [i for i, of_text in enumerate(spans) if of_text]
            for i, of_text in zip(some, _word_spans(batch.column(place).take(pa.array(some, pa.int64())), [spans[i] for i in some], least_words)):
                texts[i], removed[i] = _cut(texts[i].encode(), of_text)
            columns = batch.columns
            columns[place] = pa.array(texts, batch.column(place).type)
            columns[-1] = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return kept.join(spans, kept["doc_id"] == spans["ranked_id"], "left").drop(spans["ranked_id"]).mapInArrow(cut, schema)
