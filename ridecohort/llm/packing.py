"""Packing of tokenised documents into training sequences of fixed length.

Sequences are planned on the histogram of piece lengths, which has at most as
many entries as a sequence has tokens, whatever the size of the corpus. The plan
follows the linear grouping scheme: large lengths form groups of equal
cardinality and are rounded up to their group's longest; patterns of few group
sizes fill the sequences; the actual lengths take the rounded ones' places; and
small pieces go where they fit best. Pieces then look up their places in the plan
by length and rank, so that no task ever sees more than its share of them.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.session import shared_root

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUPS = 256
SMALL_SHARE = 8
"""Pieces up to this fraction (one in so many) of a sequence count as small."""
CACHED_WORDS = 600_000
"""A worker process knows at most this many words; when there are more, it keeps those that it has just met again."""
JOINED_PARTS = 64
SPACE = "\u0120"
"""How byte-level tokenizers write a space."""

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class TokenIds:
    """Token ids of texts under a byte-level BPE tokenizer, as little-endian 32-bit bytes.

    Such a tokenizer starts a new token at every single space between two visible
    characters, so texts are cut there and each distinct part is tokenised once. Many
    parts share a call, as joined ones have the same tokens.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self.after_space[[number for token, number in tokens.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _cut(text: str) -> list[str]:
        if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):  # white space stands singly
            return text.replace(" ", "\0 ").split("\0")
        first, *others = _SAFE_CUT.split(text)
        return [first, *(" " + x for x in others)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        parts = [self._cut(text) if text else [] for text in texts]
        words = set().union(*parts)
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in words.intersection(self.known)}
        self._learn(list(words.difference(self.known)))
        return [b"".join(map(self.known.__getitem__, cut)) for cut in parts]

    def _learn(self, new: list[str]) -> None:
        """Tokenise parts; those whose only space stands before them are joined, and told apart by the tokens that begin with it."""
        single, others = [], []
        for part in new:
            (single if part[0] == " " and part.count(" ") == 1 and not part[-1].isspace() else others).append(part)
        groups = [single[low : low + JOINED_PARTS] for low in range(0, len(single), JOINED_PARTS)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(["".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            at = (4 * np.flatnonzero(self.after_space[ids])).tolist()
            if len(at) == len(group):
                joined = ids.tobytes()
                self.known.update(zip(group, [joined[low:high] for low, high in zip(at, [*at[1:], len(joined)])]))
            else:
                others += group
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _token_ids(path: str) -> TokenIds:
    """Kept for as long as the worker process runs, so that its later tasks know the words of earlier ones."""
    return TokenIds(path)


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and cut those that are longer than a sequence.

    Returns ``(doc_id, piece, start, length, ids_crc32)``. A document's ids are
    those of its text and then ``end_id``; null is an empty text. A long document's
    first piece takes what full sequences leave over.
    """
    end = np.array([end_id], "<u4").tobytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _token_ids(tokenizer_path)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows = []
                for doc_id, found in zip(part.column(0).to_pylist(), ids.encode(part.column(1).to_pylist())):
                    found += end
                    count = len(found) // 4
                    cut = [0, *range(count % sequence_tokens or sequence_tokens, count + 1, sequence_tokens)] if count > sequence_tokens else [0, count]
                    rows += [(doc_id, i, a, b - a, zlib.crc32(found[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cut, cut[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _groups(counts: dict[int, int], above: int) -> list[list[tuple[int, int]]]:
    """Lengths over ``above`` in groups of equal cardinality, the longest first, as (length, count) runs."""
    large = sorted(((n, c) for n, c in counts.items() if n > above), reverse=True)
    each = -(-sum(c for _, c in large) // GROUPS)
    groups: list[list[tuple[int, int]]] = []
    room = 0
    for length, count in large:
        while count:
            if not room:
                groups.append([])
                room = each
            take = min(room, count)
            groups[-1].append((length, take))
            room -= take
            count -= take
    return groups


def _best_pattern(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, the longest remaining size included."""
    first = next(i for i, n in enumerate(left) if n)
    reached: dict[int, tuple[int, ...]] = {sizes[first]: (first,)}
    for i in range(first, len(sizes)):
        most = min(left[i] - (i == first), capacity // sizes[i])
        for total, chosen in list(reached.items()):
            for n in range(1, most + 1):
                further = total + n * sizes[i]
                if further > capacity:
                    break
                reached.setdefault(further, chosen + (i,) * n)
    best = reached[max(reached)]
    return [best.count(i) for i in range(len(sizes))]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences for pieces of the given lengths, as ``(how many, lengths in each)``.

    ``counts`` has the number of pieces of each length, none over ``capacity``. The
    plan's size depends on the number of different lengths only.
    """
    counts = {n: c for n, c in counts.items() if c}
    plan: list[tuple[int, list[int]]] = []
    if full := counts.pop(capacity, 0):
        plan.append((full, [capacity]))
    groups = _groups(counts, capacity // SMALL_SHARE)
    sizes, left = [g[0][0] for g in groups], [sum(c for _, c in g) for g in groups]
    open_runs: list[tuple[int, list[int]]] = []
    while any(left):
        pattern = _best_pattern(sizes, left, capacity)
        times = min(left[i] // n for i, n in enumerate(pattern) if n)
        slots = [i for i, n in enumerate(pattern) for _ in range(n)]
        for i in slots:
            left[i] -= times
        while times:  # the actual lengths, as far as every slot's stays the same
            heads: list[int] = []
            used: Counter[tuple[int, int]] = Counter()
            for i in slots:
                at = next(k for k, (_, c) in enumerate(groups[i]) if c > used[i, k])
                used[i, at] += 1
                heads.append(groups[i][at][0])
            same = min(times, *(groups[i][k][1] // n for (i, k), n in used.items()))
            for (i, k), n in used.items():
                groups[i][k] = groups[i][k][0], groups[i][k][1] - n * same
            for i in set(slots):
                groups[i] = [run for run in groups[i] if run[1]]
            open_runs.append((same, heads))
            times -= same
    # best fit: small pieces, the longest first, into the fullest sequences that still hold them
    room: dict[int, list[tuple[int, list[int]]]] = {}
    for run in open_runs:
        room.setdefault(capacity - sum(run[1]), []).append(run)
    free = sorted(room)
    for length in sorted((n for n in counts if n <= capacity // SMALL_SHARE), reverse=True):
        count = counts[length]
        while count:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                each = capacity // length
                new = (count // each, [length] * each) if count >= each else (1, [length] * count)
                count -= new[0] * len(new[1])
            else:
                gap = free[at]
                times, inside = room[gap].pop()
                each = min(gap // length, count)
                used = min(times, count // each)
                if times > used:
                    room[gap].append((times - used, inside))
                if not room[gap]:
                    del room[gap], free[at]
                new = used, inside + [length] * each
                count -= used * each
            gap = capacity - sum(new[1])
            if gap not in room:
                bisect.insort(free, gap)
            room.setdefault(gap, []).append(new)
    return plan + [run for runs in room.values() for run in runs]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces into as few sequences as the plan needs.

    Adds ``sequence_id`` and ``offset`` to ``pieces``, which have ``doc_id``,
    ``piece`` and a ``length`` from 1 to ``sequence_tokens``. Offsets of a sequence
    leave no gap and start at 0. Pieces of one length are interchangeable, so
    ties, repeated rows and null ids each get a place of their own. An empty table
    gives an empty result. ``pieces`` is read more than once and should be stored.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # pieces of one length are ranked within a hashed part, behind the parts before it
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    places: list[tuple[int, int, int, int, int, int]] = []
    taken: Counter[int] = Counter()
    sequence = 0
    for times, lengths in plan_sequences(counts, sequence_tokens):
        offset = 0
        for length, each in sorted(Counter(lengths).items()):
            places.append((length, taken[length], taken[length] + times * each, each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    plan = F.broadcast(
        spark.createDataFrame(places, "length long, low long, high long, each long, sequence long, at long")
        .groupBy("length")
        .agg(F.array_sort(F.collect_list(F.struct("low", "high", "each", "sequence", "at"))).alias("places"))
    )
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1 + F.col("before")
    ranked = dealt.join(before, ["length", "part"]).withColumn("rank", rank).join(plan, "length")
    place = F.filter("places", lambda p: (p["low"] <= F.col("rank")) & (F.col("rank") < p["high"]))[0]
    ranked = ranked.withColumn("place", place).withColumn("nth", F.col("rank") - F.col("place.low"))
    return ranked.select(
        *pieces.columns,
        (F.col("place.sequence") + F.floor(F.col("nth") / F.col("place.each"))).cast("long").alias("sequence_id"),
        (F.col("place.at") + F.pmod("nth", "place.each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and pack them into sequences of ``sequence_tokens``.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``; see
    :func:`token_pieces` and :func:`pack`. The pieces, a few numbers for each
    document, are checkpointed, so every text is tokenised once. Rows with null ids or texts are
    packed like others, repeated rows each on their own; other columns are ignored.
    """
    shared_root(documents.sparkSession)
    return pack(token_pieces(documents, tokenizer_path, sequence_tokens).checkpoint(), sequence_tokens)
