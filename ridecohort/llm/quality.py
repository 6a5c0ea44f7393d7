"""Quality of documents, by a small convolutional network over bytes.

Learned filters slide over a text's bytes. The text is cut into chunks that
overlap by a filter's width, so every byte is seen in every position; each filter's
strongest response in a chunk is kept, responses are averaged over the chunks,
and one hidden layer combines them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecohort.llm.samples import labelled_sample
from ridecohort.llm.words import slices, text_bytes

SAMPLE_ROWS = 3000
ACCEPTED = 0.7
"""A document with at least this probability of good quality is accepted."""
WIDTH, FILTERS, HIDDEN, CHUNK = 5, 16, 12, 256
EPOCHS, BATCH, RATE = 6, 32, 0.01

Weights = dict[str, np.ndarray]
_PAD = b"\0" * (WIDTH - 1)


def _convolve(weights: Weights, data: np.ndarray) -> np.ndarray:
    """Each filter's response at each position with WIDTH bytes from there on."""
    count = len(data) - WIDTH + 1
    response = weights["filters"][0].take(data[:count], axis=0)
    for i in range(1, WIDTH):
        response += weights["filters"][i].take(data[i : i + count], axis=0)
    return response


def _combine(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled @ weights["in"] + weights["in_bias"], 0)
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ weights["out"] + weights["out_bias"], -30, 30)))


def fit_quality(sample: list[tuple[str, object]], seed: int = 0) -> Weights:
    """Train the network on (text, 0 or 1) pairs by backpropagation; without pairs it answers 0.5."""
    rng = np.random.default_rng(seed)
    weights = {
        "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        "in": rng.normal(0, 0.5, (FILTERS, HIDDEN)).astype(np.float32),
        "in_bias": np.full(HIDDEN, 0.1, np.float32),
        "out": np.zeros(HIDDEN, np.float32),
        "out_bias": np.zeros(1, np.float32),
    }
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    step = 0
    texts = [np.frombuffer(t.encode() + _PAD, np.uint8) if t else np.frombuffer(b"\0" + _PAD, np.uint8) for t, _ in sample]
    labels = np.array([int(y) for _, y in sample], np.float32)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), BATCH):
            batch = order[low : low + BATCH]
            pooled = np.zeros((len(batch), FILTERS), np.float32)
            peaks = []
            for row, i in enumerate(batch):
                response = _convolve(weights, texts[i])
                chunks = -(-len(response) // CHUNK)
                full = np.full((chunks * CHUNK, FILTERS), -np.inf, np.float32)
                full[: len(response)] = response
                full = full.reshape(chunks, CHUNK, FILTERS)
                at = full.argmax(axis=1)
                top = np.take_along_axis(full, at[:, None], axis=1)[:, 0]
                pooled[row] = np.maximum(top, 0).mean(axis=0)
                peaks.append((at + np.arange(chunks)[:, None] * CHUNK, top > 0))
            hidden, score = _combine(weights, pooled)
            error = (score - labels[batch]) / len(batch)
            back = np.outer(error, weights["out"]) * (hidden > 0)
            into = back @ weights["in"].T
            gradient = {"out": hidden.T @ error, "out_bias": error.sum(keepdims=True), "in": pooled.T @ back, "in_bias": back.sum(axis=0)}
            gradient["filters"] = np.zeros_like(weights["filters"])
            for row, (i, (at, active)) in enumerate(zip(batch, peaks)):
                chunk, which = np.nonzero(active)
                for k in range(WIDTH):
                    np.add.at(gradient["filters"][k], (texts[i][at[chunk, which] + k], which), into[row, which] / len(at))
            step += 1
            for k, (mean, square) in moments.items():
                mean += 0.1 * (gradient[k] - mean)
                square += 0.001 * (gradient[k] ** 2 - square)
                weights[k] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def quality_scores(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Probability of good quality for every text; null counts as empty."""
    data, bounds = text_bytes(texts)
    scores = np.zeros(len(texts))
    for low, high in slices(bounds, 1 << 16):
        parts = [data[bounds[i] : bounds[i + 1]].tobytes() or b"\0" for i in range(low, high)]
        joined = np.frombuffer(_PAD.join(parts) + _PAD, np.uint8)
        sizes = np.array([len(p) for p in parts])
        start = np.concatenate([[0], np.cumsum(sizes + WIDTH - 1)[:-1]])
        chunks = -(-sizes // CHUNK)
        text = np.repeat(np.arange(len(parts)), chunks)
        first = start[text] + CHUNK * (np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks))
        ends = np.minimum(first + CHUNK, (start + sizes)[text])
        # every second range is what lies between two texts, or empty: it is not looked at
        response = np.concatenate([_convolve(weights, joined), np.zeros((1, FILTERS), np.float32)])
        top = np.maximum.reduceat(response, np.stack([first, ends], axis=1).ravel(), axis=0)[::2]
        pooled = np.add.reduceat(np.maximum(top, 0), np.cumsum(chunks) - chunks, axis=0) / chunks[:, None]
        scores[low:high] = _combine(weights, pooled)[1]
    return scores


def score_quality(documents: DataFrame, weights: Weights) -> DataFrame:
    """``documents`` with the column ``score``: the probability, 0 to 1, that a text is of good quality.

    Whole texts are read, one row gives one row, and only ``text`` matters. Null
    texts score like empty ones. An input column named ``score`` is replaced.
    """
    kept = documents.drop("score")
    place = kept.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(quality_scores(shared.value, batch.column(place)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return kept.mapInArrow(read, StructType(kept.schema.fields + StructType.fromDDL("score double").fields))


def quality_weights(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Weights:
    """A network fitted on at most ``rows`` documents that ``labels`` (doc_id, quality) marks 0 or 1."""
    marked = labels.select("doc_id", F.col("quality").alias("label")).filter("label IN (0, 1)")
    return fit_quality(labelled_sample(documents, marked, rows))
