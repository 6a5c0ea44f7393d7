"""Toxicity of documents, by two class-conditional Kneser-Ney models.

One model learns toxic texts and one ordinary texts. Both see a word as a stem and
its ending: words back off to their stem, which counts by how many different words
of the class continue it, and stems to counts that both classes share. So an inflected
or new form of a toxic expression counts like others of its stem, and a rare
expression that neither class is known for counts for neither. A text is judged by the
difference of its two log-likelihoods per word: over the whole text, and over its most
toxic passages of fixed lengths, which stay visible in a long text. A logistic function of
these gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecohort.llm.samples import labelled_sample
from ridecohort.llm.words import ALPHANUMERIC, Hasher

SAMPLE_ROWS = 10000
DISCOUNT = 0.75
STEM_BYTES = 6
PASSAGE_WORDS = (1, 4, 16, 64)


class ToxicityModel(NamedTuple):
    """Toxic minus ordinary log-likelihood of each known word, and of unknown words by their stem.

    The last of ``by_stem`` is for words of an unknown stem.
    """

    words: np.ndarray
    by_word: np.ndarray
    stems: np.ndarray
    by_stem: np.ndarray
    logistic: np.ndarray


def _stemmed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each slice of texts: its first row, where each text's words begin, and the words' and stems' hashes."""
    hasher = Hasher(ALPHANUMERIC)
    for low, _, words, stems in hasher.stemmed(texts, STEM_BYTES):
        yield low, words.first, words.hashes, stems


def _place(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where the sorted ``known`` holds each value, else its length."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.searchsorted(known, values)
    at[known[np.minimum(at, len(known) - 1)] != values] = len(known)
    return at


def _count(sample: list[tuple[str, object]]) -> ToxicityModel:
    """Both models, without the logistic function."""
    labels = np.array([int(y) for _, y in sample], np.int64)
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))]
    for low, first, hashes, stems in _stemmed(pa.array([t for t, _ in sample], pa.string())):
        classes = np.repeat(labels[low : low + len(first) - 1], np.diff(first))
        own, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        parts.append((own, stems[example], np.bincount(2 * which + classes, minlength=2 * len(own)).reshape(-1, 2)))
    found, found_stems, found_counts = (np.concatenate(x) for x in zip(*parts))
    words, example, which = np.unique(found, return_index=True, return_inverse=True)
    stems, stem = np.unique(found_stems[example], return_inverse=True)
    counts = np.stack([np.bincount(which, found_counts[:, k], len(words)) for k in (0, 1)], axis=1)
    kinds = np.stack([np.bincount(stem, counts[:, k] > 0, len(stems) + 1) for k in (0, 1)], axis=1)

    total, kinds_total = np.maximum(counts.sum(axis=0), 1), np.maximum(kinds.sum(axis=0), 1)
    shared = (kinds.sum(axis=1) + 0.5) / (kinds.sum() + 0.5 * len(kinds))
    of_stem = np.maximum(kinds - DISCOUNT, 0) / kinds_total
    of_stem += (1 - of_stem.sum(axis=0)) * shared[:, None]
    both = counts.sum(axis=1)
    ending = (both + 0.5) / (np.bincount(stem, both + 0.5, len(stems) + 1) + 0.5)[stem]
    of_word = np.maximum(counts - DISCOUNT, 0) / total
    of_word += (1 - of_word.sum(axis=0)) * of_stem[stem] * ending[:, None]
    by_word, by_stem = (np.log(x[:, 1] / x[:, 0]).astype(np.float32) for x in (of_word, of_stem))
    return ToxicityModel(words, by_word, stems, by_stem, np.zeros(2 + len(PASSAGE_WORDS)))


def likelihood_differences(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Toxic minus ordinary log-likelihood per word: of each whole text, and of its most toxic passages."""
    found = np.zeros((len(texts), 1 + len(PASSAGE_WORDS)))
    for low, first, hashes, stems in _stemmed(texts):
        if not len(hashes):
            continue
        at = _place(model.words, hashes)
        new = np.flatnonzero(at == len(model.words))
        each = np.append(model.by_word, np.float32(0))[at]
        each[new] = model.by_stem[_place(model.stems, stems[new])]
        total = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
        size = np.diff(first)
        filled = np.flatnonzero(size)
        start = first[filled]
        found[low + filled, 0] = (total[first[filled + 1]] - total[start]) / size[filled]
        for i, length in enumerate(PASSAGE_WORDS, 1):
            ends = np.minimum(np.arange(len(hashes)) + length, np.repeat(first[1:], size))
            found[low + filled, i] = np.maximum.reduceat(total[ends] - total[:-1], start) / length
    return found


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularised logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(sample: list[tuple[str, object]]) -> ToxicityModel:
    """Fit both models and the score on (text, 0 or 1) pairs; without pairs every score is 0.5.

    The logistic function is fitted on every third pair, with models that have not seen it.
    """
    held = sample[::3]
    counted = _count([pair for i, pair in enumerate(sample) if i % 3])
    x = likelihood_differences(counted, pa.array([t for t, _ in held], pa.string()))
    return _count(sample)._replace(logistic=_fit_logistic(x, np.array([int(y) for _, y in held], float)))


def toxicity_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; null counts as empty."""
    return 1 / (1 + np.exp(-np.clip(likelihood_differences(model, texts) @ model.logistic[:-1] + model.logistic[-1], -30, 30)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with the column ``score``: the probability, 0 to 1, that a text is toxic.

    Whole texts are read, one row gives one row, and only ``text`` matters. Null
    texts score like empty ones. An input column named ``score`` is replaced.
    """
    kept = documents.drop("score")
    place = kept.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(toxicity_scores(shared.value, batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return kept.mapInArrow(read, StructType(kept.schema.fields + StructType.fromDDL("score double").fields))


def toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Models fitted on at most ``rows`` documents that ``labels`` (doc_id, toxic) marks 0 or 1."""
    marked = labels.select("doc_id", F.col("toxic").alias("label")).filter("label IN (0, 1)")
    return fit_toxicity(labelled_sample(documents, marked, rows))
