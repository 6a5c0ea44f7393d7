"""Fill-in-the-middle forms of documents.

A text is cut into prefix, middle and suffix at code points, and the parts are put
in an order that lets a left-to-right model learn to fill in the middle.

Cuts are drawn in code points but made in UTF-8 bytes. In between stands an index of the
exceptions alone: where the characters of several bytes are, and how many bytes too many
they have taken up so far. One binary search turns a cut into its byte; a text in
ASCII has no exceptions, and its cuts are bytes already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecohort.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"


class ExceptionIndex:
    """Where code points of consecutive UTF-8 texts begin, from their characters of several bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.lead = np.flatnonzero(data >= 0xC0)
        first = data[self.lead]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.point = self.lead - self.excess[:-1]

    def points(self, byte: np.ndarray) -> np.ndarray:
        """Code points before each byte position; the positions must be character bounds."""
        return byte - self.excess[np.searchsorted(self.lead, byte)]

    def bytes(self, point: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return point + self.excess[np.searchsorted(self.point, point)]


def _arranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut and rearrange the texts of (doc_id, text, form, one, two)."""
    data, bounds = text_bytes(batch.column(1))
    forms = batch.column(2).to_pylist()
    draws = np.stack([batch.column(i).to_numpy() for i in (3, 4)])
    size, prefix, middle, output = [], [], [], []
    for low, high in slices(bounds):
        part = data[bounds[low] : bounds[high]]
        index = ExceptionIndex(part)
        starts = index.points(bounds[low : high + 1] - bounds[low])
        points = np.diff(starts)
        cuts = np.sort(draws[:, low:high] % (points + 1), axis=0)
        places = index.bytes(np.stack([starts[:-1], *(starts[:-1] + cuts), starts[1:]]))
        text = part.tobytes()
        for form, (a, b, c, d) in zip(forms[low:high], places.T.tolist()):
            if form == "psm":
                output.append(b"<P>%b<S>%b<M>%b" % (text[a:b], text[c:d], text[b:c]))
            elif form == "spm":
                output.append(b"<S>%b<P>%b<M>%b" % (text[c:d], text[a:b], text[b:c]))
            else:
                output.append(text[a:d])
        size.append(points)
        prefix.append(cuts[0])
        middle.append(cuts[1] - cuts[0])
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (size, prefix, middle)]
    plain = np.array([form == "plain" for form in forms], bool)
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            pa.array(joined[0], pa.int64()),
            batch.column(2),
            pa.array(joined[1], pa.int64(), mask=plain),
            pa.array(joined[2], pa.int64(), mask=plain),
            pa.array(output, pa.binary()).cast(pa.string()),
        ],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Documents with their parts in fill-in-the-middle order.

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output)``, one row per row
    of ``documents``: the text's length, its form, and the lengths of two of its parts, all in code
    points, and the rearranged text. Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    and ``plain`` (the text as it is, without cuts). Of all documents, ``plain_percent``
    stay plain; of the others, ``suffix_first_percent`` have the suffix first.

    Cuts and form depend on ``seed`` and ``doc_id`` alone, so rows that repeat an id are cut
    alike if their texts are equal, and a rerun gives the same result. A null doc_id draws like an empty one.
    Texts that are null, empty, or hold one of the three marks stay plain. Texts of any length are
    cut whole; a task needs some ten times the longest one in memory. Other columns are
    ignored, and an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    form = (
        F.when((text == "") | text.rlike(MARKS) | (three % 100 >= 100 - plain_percent), "plain")
        .when(four % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_arranged, batches)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two")).mapInArrow(
        arrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` of :func:`fill_in_middle` was made from."""
    part = F.split(output, MARKS, -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
