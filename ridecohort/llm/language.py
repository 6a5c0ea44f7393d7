"""Language of documents, by a bidirectional gated recurrent network over bytes.

A text is cut into segments that are read forwards and backwards side by side.
Both readings together give each byte a distribution over the languages, and the
mean over all bytes is the document's. The network is trained by backpropagation
through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecohort.llm.samples import sample_of_each
from ridecohort.llm.words import slices, text_bytes

SAMPLE_ROWS = 500
"""Documents of each language to learn from."""
UNITS, SEGMENT = 6, 64
STEPS, BATCH, RATE = 240, 128, 0.02
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def _read(weights: Weights, way: str, data: np.ndarray, steps: list | None = None) -> np.ndarray:
    """States (time, unit, segment) of one direction over bytes (time, segment); ``steps`` gets what training needs."""
    table, recurrent = np.ascontiguousarray(weights[f"{way}_byte"].T), weights[f"{way}_state"]
    state = np.zeros((UNITS, data.shape[1]), np.float32)
    states = np.empty((len(data), UNITS, data.shape[1]), np.float32)
    for time, row in enumerate(data):
        seen, kept = np.ascontiguousarray(table.take(row, axis=0).T), recurrent @ state
        gates = seen[: 2 * UNITS] + kept[: 2 * UNITS]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:UNITS], gates[UNITS:]
        new = np.tanh(seen[2 * UNITS :] + reset * kept[2 * UNITS :])
        before, state = state, np.add(new, update * (state - new), out=states[time])
        if steps is not None:
            steps.append((update, reset, new, before, kept))
    return states


def _labels(weights: Weights, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Distribution over the languages (time, language, segment) at every position."""
    out = weights["forward_out"] @ ahead
    out += weights["backward_out"] @ behind
    out += weights["bias"][:, None]
    np.exp(out, out=out)
    out /= out.sum(axis=1, keepdims=True)
    return out


def _back(weights: Weights, way: str, data: np.ndarray, steps: list, error: np.ndarray, gradient: Weights) -> None:
    """Backpropagation through time; ``error`` is that of each step's state."""
    later = np.zeros_like(error[0])
    recurrent = weights[f"{way}_state"]
    for row, (update, reset, new, before, kept), own in zip(data[::-1], steps[::-1], error[::-1]):
        later = later + own
        to_new = later * (1 - update) * (1 - new**2)
        to_update = later * (before - new) * update * (1 - update)
        to_reset = to_new * kept[2 * UNITS :] * reset * (1 - reset)
        seen = np.concatenate([to_update, to_reset, to_new])
        through = np.concatenate([to_update, to_reset, to_new * reset])
        np.add.at(gradient[f"{way}_byte"].T, row, seen.T)
        gradient[f"{way}_state"] += through @ before.T
        later = later * update + recurrent.T @ through


def fit_language(sample: list[tuple[str, str]], seed: int = 0) -> tuple[list[str], Weights]:
    """Train on (text, language) pairs; the languages in the order of the network's outputs."""
    rng = np.random.default_rng(seed)
    languages = sorted({y for _, y in sample})
    weights = {"bias": np.zeros(len(languages), np.float32)}
    for way in ("forward", "backward"):
        weights[f"{way}_byte"] = rng.normal(0, 0.5, (3 * UNITS, 256)).astype(np.float32)
        weights[f"{way}_state"] = rng.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32)
        weights[f"{way}_out"] = rng.normal(0, 0.3, (len(languages), UNITS)).astype(np.float32)
    by_language = [[t.encode() for t, y in sample if y == name and t] for name in languages]
    by_language = [texts or [b" "] for texts in by_language]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    for step in range(1, STEPS + 1 if languages else 1):
        truth = rng.integers(len(languages), size=BATCH)  # every language as often as any other
        data = np.full((SEGMENT, BATCH), 32, np.uint8)
        for i, y in enumerate(truth):
            text = by_language[y][rng.integers(len(by_language[y]))]
            at = rng.integers(max(1, len(text) - SEGMENT + 1))
            part = np.frombuffer(text[at : at + SEGMENT], np.uint8)
            data[: len(part), i] = part
        forward: list[tuple[np.ndarray, ...]] = []
        backward: list[tuple[np.ndarray, ...]] = []
        ahead = _read(weights, "forward", data, forward)
        behind = _read(weights, "backward", data[::-1], backward)[::-1]
        error = _labels(weights, ahead, behind)
        error[:, truth, np.arange(BATCH)] -= 1
        error /= SEGMENT * BATCH
        gradient = {k: np.zeros_like(v) for k, v in weights.items()}
        gradient["bias"] = error.sum(axis=(0, 2))
        gradient["forward_out"] = np.einsum("tlb,tub->lu", error, ahead)
        gradient["backward_out"] = np.einsum("tlb,tub->lu", error, behind)
        _back(weights, "forward", data, forward, weights["forward_out"].T @ error, gradient)
        _back(weights, "backward", data[::-1], backward, (weights["backward_out"].T @ error)[::-1], gradient)
        for k, (mean, square) in moments.items():
            mean += 0.1 * (gradient[k] - mean)
            square += 0.01 * (gradient[k] ** 2 - square)
            weights[k] = weights[k] - np.float32(RATE) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return languages, {k: v.astype(np.float32) for k, v in weights.items()}


def language_shares(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Mean over a text's bytes of their distributions over the languages."""
    data, bounds = text_bytes(texts)
    shares = np.zeros((len(texts), len(weights["bias"])))
    for low, high in slices(bounds, 1 << 16):
        own = bounds[low : high + 1] - bounds[low]
        part = data[bounds[low] : bounds[high]]
        size = np.diff(own)
        segments = -(-size // SEGMENT)
        text = np.repeat(np.arange(high - low), segments)
        if not len(text):
            continue
        first = own[text] + SEGMENT * (np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments))
        at = first + np.arange(SEGMENT)[:, None]
        inside = at < own[text + 1]
        found = np.where(inside, part[np.minimum(at, len(part) - 1)], np.uint8(32))
        ahead, behind = _read(weights, "forward", found), _read(weights, "backward", found[::-1])[::-1]
        mass = np.einsum("tlb,tb->bl", _labels(weights, ahead, behind), inside.astype(np.float32))
        filled = np.flatnonzero(segments)
        shares[low + filled] = np.add.reduceat(mass, (np.cumsum(segments) - segments)[filled], axis=0) / size[filled, None]
    return shares


def identify_languages(documents: DataFrame, languages: list[str], weights: Weights) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``documents``.

    ``score`` is the predicted language's share of the text, from 0 to 1. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if no language was learned.
    Only doc_id and text are read; rows that repeat a doc_id are returned each.
    """
    shared = documents.sparkSession.sparkContext.broadcast((languages, weights))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, learned = shared.value
        for batch in batches:
            shares = language_shares(learned, batch.column(1)) if names else np.zeros((batch.num_rows, 1))
            best = shares.argmax(axis=1)
            known = np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool) & bool(names)
            predicted = [names[i] if ok else UNKNOWN for i, ok in zip(best, known)]
            score = np.where(known, np.clip(shares[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predicted, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        read, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    )


def language_weights(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], Weights]:
    """A network fitted on at most ``rows`` documents of each language that ``labels`` (doc_id, lang) names."""
    return fit_language(sample_of_each(documents, labels.select("doc_id", F.col("lang").alias("label")), rows))
