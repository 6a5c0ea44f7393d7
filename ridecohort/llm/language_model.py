"""Log-probability of documents under a hierarchical Pitman-Yor model of words.

Every word is a context with a restaurant of its own: the words that follow it are
customers, seated at tables by word, and each table sends a customer to the parent
restaurant that all contexts share. Seatings are sampled by Gibbs sweeps.

All successions of words are rows of a Spark table. A succession met only once has one
table for certain; the others are sampled in tasks that hold the rows of neighbouring
contexts. A task's sweeps see its own changes at once, and those of other tasks
when all have ended their burn-in.

A text's log-probability is a sum over its words, as if none had been seen after the
one before, and a gain for each succession that the corpus holds. Only a fixed number of
words and successions, the most frequent ones, go to every task; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecohort.llm.words import NOT_SPACE, Hasher, mix
from ridecohort.session import shared_root, stored

COMMON_WORDS = 400_000
COMMON_SUCCESSIONS = 500_000
"""At most so many words and successions are sent to every task; the others are joined."""
SWEEPS, BURN_IN = 12, 4
STRENGTH = 10.0
END = np.uint64(0x656E64)
"""The token that ends every text."""

BASE_PRIOR = 0.1


class Model(NamedTuple):
    """Different words, tables of all contexts, and the discount."""

    words: int
    tables: float
    discount: float

    def parent(self, sent: Column | np.ndarray | float) -> Column | np.ndarray | float:
        """Probability, in the parent restaurant, of a word that contexts sent so many customers for."""
        return (sent - self.discount + self.new) / (STRENGTH + self.tables)

    @property
    def new(self) -> float:
        """What each word has from the even distribution over all words and one more."""
        return (STRENGTH + self.discount * self.words) / (self.words + 1)

    def unseen(self) -> float:
        """Probability of any new word in the parent restaurant."""
        return self.new / (STRENGTH + self.tables)

    def gain(self, n: np.ndarray, tables: np.ndarray, opened: np.ndarray, sent: np.ndarray) -> np.ndarray:
        """By how much a succession's log10 probability exceeds that of an unseen one of the same words."""
        return np.log10(1 + np.maximum(n - self.discount * tables, 0) / ((STRENGTH + self.discount * opened) * self.parent(sent)))


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of each slice: its first row, every token's hash, and where each text's tokens begin and the last's end."""
    for low, _, words in Hasher(NOT_SPACE).columns(texts):
        first = words.first + np.arange(len(words.first))
        hashes = np.full(first[-1], END)
        inside = np.ones(len(hashes), bool)
        inside[first[1:] - 1] = False
        hashes[inside] = words.hashes
        yield low, hashes, first


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token stands in ``documents``, by its hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if parts := [hashes for _, hashes, _ in _tokens(batch.column(0))]:
                words, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(read, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, room: int) -> tuple[Column, int, int]:
    """A filter for at most ``room`` rows with the highest ``n``, the number of all rows, and the sum of their ``n``."""
    # exact for 1 and 2, then eight classes for every doubling
    size = F.when(F.col("n") <= 2, F.col("n")).otherwise(F.floor(F.log2("n") * 8)).cast("long")
    sizes = sorted(tuple(r) for r in counts.groupBy(size.alias("size")).agg(F.count("*"), F.sum("n")).collect())
    least = sizes[-1][0] + 1 if sizes else 0
    for at, rows, _ in reversed(sizes):
        room -= rows
        if room < 0:
            break
        least = at
    return size >= least, sum(x[1] for x in sizes), sum(x[2] for x in sizes)


def _collected(table: DataFrame) -> list[np.ndarray]:
    """The columns of a table of bounded size; as Arrow data, they need no Python object for each row."""
    return [column.to_numpy() for column in table.toArrow().columns]


def _place(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _codes(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A common word's place among them, or a negative number made of the hash."""
    at = _place(common, hashes)
    return np.where(at >= 0, at, (hashes | np.uint64(1 << 63)).view(np.int64))


def _successions(codes: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each one, and a key of both; a text starts as after an end."""
    before = np.concatenate([end, codes[:-1]])
    return before, _key(before, codes)


def _key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64))


def count_successions(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``(context, word, n)``: how often each word follows each other one, by their codes."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = _codes(shared.value, np.array([END]))
        for batch in batches:
            if parts := [_codes(shared.value, hashes) for _, hashes, _ in _tokens(batch.column(0))]:
                word = np.concatenate(parts)
                context, key = _successions(word, end)
                _, at, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(context[at]), pa.array(word[at]), pa.array(n)], ["context", "word", "n"])

    found = documents.select("text").mapInArrow(read, "context long, word long, n long")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n"))


def _restaurants(successions: DataFrame, tables: Column) -> DataFrame:
    """``(code, customers, opened, sent)``: each word's customers and tables as a context, and its tables in all contexts."""
    none = F.lit(0.0)
    contexts = successions.groupBy(F.col("context").alias("code")).agg(F.sum("n").alias("customers"), F.sum(tables).alias("opened"))
    words = successions.groupBy(F.col("word").alias("code")).agg(F.sum(tables).alias("sent"))
    return contexts.withColumn("sent", none).union(words.select("code", F.lit(0).cast("long"), none, "sent"))


def _summed(restaurants: DataFrame) -> DataFrame:
    return stored(restaurants.groupBy("code").agg(*(F.sum(x).alias(x) for x in ("customers", "opened", "sent"))), "restaurants")


def _seat(rng: np.random.Generator, customers: np.ndarray, weight: np.ndarray, discount: float, others: np.ndarray) -> np.ndarray:
    """Tables taken by each dish's customers, who come one after the other.

    A customer opens a table in proportion to the dish's ``weight`` in the parent
    restaurant and to the tables there are. Beyond the 32nd, customers come in groups that
    grow by an eighth each, and a group sees the tables that were there before it.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = 1
    left = np.flatnonzero(customers > seated)
    while len(left):
        group = max(1, seated // 8) if seated >= 32 else 1
        opening = (STRENGTH + discount * (others[left] + tables[left])) * weight[left]
        coming = np.minimum(customers[left] - seated, group)
        tables[left] += rng.binomial(coming, opening / (opening + np.maximum(seated - discount * tables[left], 1e-9)))
        seated += group
        left = left[customers[left] > seated]
    return tables


def sample_tables(
    rng: np.random.Generator, model: Model, rows: tuple[np.ndarray, ...], opened: np.ndarray, sent: np.ndarray, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tables of successions ``(context, word, n, tables)`` after Gibbs sweeps, and their mean over these.

    ``opened`` and ``sent`` are the tables of each row's context and those of its word in all contexts, before the first
    sweep. A sweep takes each context's customers of one dish after the other's out, given the tables
    of the context's other dishes and the parent's state, and seats them anew.
    """
    context, word, n, start = rows
    _, of_context = np.unique(context, return_inverse=True)
    _, of_word = np.unique(word, return_inverse=True)
    tables, mean = start, np.zeros(len(n))
    for _ in range(sweeps):
        more = tables - start
        parent = model._replace(tables=model.tables + more.sum()).parent(sent + np.bincount(of_word, more)[of_word])
        tables = _seat(rng, n, parent, model.discount, opened + np.bincount(of_context, more)[of_context] - tables)
        mean += tables / sweeps
    return tables, mean


def _placed(rows: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``rows`` with ``opened`` of their context and ``sent`` of their word; null where both are common words."""
    common = "context >= 0 AND word >= 0"
    unknown = F.lit(None).cast("double")
    rare = (
        rows.filter(f"NOT ({common})")
        .join(restaurants.select(F.col("code").alias("context"), "opened"), "context")
        .join(restaurants.select(F.col("code").alias("word"), "sent"), "word")
    )
    return rows.filter(common).select("*", unknown.alias("opened"), unknown.alias("sent")).unionByName(rare)


def _common_restaurants(restaurants: DataFrame, size: int) -> np.ndarray:
    """``opened`` and ``sent`` of the common words, by their place."""
    code, *tables = _collected(restaurants.filter("code >= 0").select("code", "opened", "sent"))
    found = np.zeros((2, size))
    found[:, code] = tables
    return found


def _read_placed(batch: pa.RecordBatch, common: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Context, word, n and tables of rows from :func:`_placed`, then ``opened`` and ``sent``."""
    context, word, n, tables, opened, sent = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("context", "word", "n", "tables", "opened", "sent"))
    known = (context >= 0) & (word >= 0)
    opened, sent = opened.copy(), sent.copy()
    opened[known], sent[known] = common[0, context[known]], common[1, word[known]]
    return (context, word, n, tables), opened, sent


def _sampled(rows: DataFrame, restaurants: DataFrame, model: Model, size: int, sweeps: int) -> DataFrame:
    """``rows`` (context, word, n, tables) with new ``tables`` after the sweeps, and their ``mean``."""
    shared = rows.sparkSession.sparkContext.broadcast(_common_restaurants(restaurants, size))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own, opened, sent = _read_placed(batch, shared.value)
                rng = np.random.default_rng([sweeps, int(_key(own[0][:1], own[1][:1])[0])])
                found = sample_tables(rng, model, own, opened, sent, sweeps)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*own[:3], *found)], ["context", "word", "n", "tables", "mean"])

    return stored(_placed(rows, restaurants).mapInArrow(sample, "context long, word long, n long, tables double, mean double"), "tables")


def _fitted(successions: DataFrame, words: int, size: int) -> tuple[Model, DataFrame, DataFrame]:
    """The model, its restaurants, and all successions as (context, word, n, tables)."""
    once, twice, kinds = successions.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count("*")).first()
    model = Model(words, kinds, float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9)))
    first = _summed(_restaurants(successions, F.lit(1.0)))
    # neighbours in this order share their context; one with very many successions is dealt to several tasks
    again = successions.filter("n > 1").repartitionByRange("context", "word").sortWithinPartitions("context", "word").withColumn("tables", F.lit(1.0))
    restaurants = first
    for sweeps, kept in ((BURN_IN, "tables"), (SWEEPS - BURN_IN, "mean")):
        again = _sampled(again, restaurants, model, size, sweeps).select("context", "word", "n", F.col(kept).alias("tables"))
        more = _restaurants(again, F.col("tables") - 1).withColumn("customers", F.lit(0).cast("long"))
        restaurants = _summed(first.union(more))
        model = model._replace(tables=float(kinds + (again.agg(F.sum(F.col("tables") - 1)).first()[0] or 0)))
    return model, restaurants, successions.filter("n = 1").withColumn("tables", F.lit(1.0)).union(again)


def _gains(successions: DataFrame, restaurants: DataFrame, model: Model, common: np.ndarray) -> DataFrame:
    """``(key, gain)`` of successions (context, word, n, tables)."""
    shared = successions.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (context, word, n, tables), opened, sent = _read_placed(batch, shared.value)
            gain = model.gain(n, tables, opened, sent)
            yield pa.RecordBatch.from_arrays([pa.array(_key(context, word).view(np.int64)), pa.array(gain.astype(np.float32))], ["key", "gain"])

    return _placed(successions, restaurants).mapInArrow(read, "key long, gain float")


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``documents`` with a model of the texts of ``training``.

    Returns, one row per row of ``documents``: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that ``training`` holds), ``train_tokens``,
    ``base_score`` (log10 probability under word counts alone, each raised by
    0.1) and ``score`` (log10 probability under the model). Perplexity is
    ``10 ** (-score / n_tokens)``. Words are split at white space, A-Z count as
    lower case, and an end token closes every text. Both scores treat all words that
    ``training`` lacks as one more word.

    A null text is an empty one and has only its end. Without training texts, every
    word is new. Rows that repeat a doc_id are scored each, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    shared_root(spark)
    counts = count_words(training).checkpoint()
    frequent, words, tokens = _most_frequent(counts, COMMON_WORDS)
    common = np.sort(_collected(counts.filter(frequent).select("word"))[0].view(np.uint64))
    successions = stored(count_successions(training, common), "successions")
    model, restaurants, seated = _fitted(successions, words, len(common))

    # what a word adds to both scores, less what a new one does
    scale = tokens + BASE_PRIOR * (words + 1)
    new = float(np.log10(BASE_PRIOR / scale)), float(np.log10(model.unseen()))
    backing = (STRENGTH + model.discount * F.col("opened")) / (STRENGTH + F.col("customers"))
    values = restaurants.select(
        F.col("code").alias("key"),
        (F.log10((F.col("customers") + BASE_PRIOR) / scale) - new[0]).alias("base"),
        (F.log10(model.parent(F.col("sent")) * backing) - new[1]).cast("float").alias("gain"),
    )
    key, *of_key = _collected(values.filter("key >= 0"))
    of_word = np.zeros((2, len(common) + 1))  # the last is that of a new or rare word
    of_word[:, key] = of_key
    placed = _common_restaurants(restaurants, len(common))
    often = _most_frequent(successions, COMMON_SUCCESSIONS)[0]
    keys, gains = _collected(_gains(seated.filter(often), restaurants, model, placed))
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((common, of_word, keys[order], np.append(gains[order], np.float32(0))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, of_word, often, gains = shared.value
        end = _codes(common, np.array([END]))
        for batch in batches:
            for low, hashes, first in _tokens(batch.column(2)):
                codes = _codes(common, hashes)
                _, keys = _successions(codes, end)
                at, word = _place(often, keys), np.maximum(codes, -1)
                start, size = first[:-1], np.diff(first)
                sums = [
                    batch.column(0).slice(low, len(size)),
                    pa.array(size),
                    pa.array(np.add.reduceat((codes >= 0).astype(np.int64), start)),
                    pa.array(np.add.reduceat(of_word[0, word], start) + size * new[0]),
                    pa.array(np.add.reduceat(of_word[1, word] + gains[at], start) + size * new[1]),
                ]
                text = np.repeat(np.arange(len(size)), size)
                rare, seldom = np.flatnonzero(codes < 0), np.flatnonzero(at < 0)
                row = np.concatenate([np.arange(len(size)), text[rare], text[seldom]])
                # a text's sums have a key that no table holds, and so join like any other row
                own = mix(keys[start] + np.arange(len(size), dtype=np.uint64))
                key = np.concatenate([own.view(np.int64), codes[rare], keys[seldom].view(np.int64)])
                only = pa.array(np.arange(len(row)), mask=np.arange(len(row)) >= len(size))
                found = pa.StructArray.from_arrays(sums, ["doc_id", "n_tokens", "n_known", "base", "model"]).take(only)
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(low + row)), pa.array(key), found], ["row", "key", "sums"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    parts = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        read, f"row long, key long, sums struct<doc_id:{kind},n_tokens:long,n_known:long,base:double,model:double>"
    )
    seldom = _gains(seated.filter(~often), restaurants, model, placed).select("key", F.lit(None).cast("double").alias("base"), "gain")
    none = F.lit(0.0)
    return (
        parts.join(values.filter("key < 0").union(seldom), "key", "left")
        .groupBy("row")
        .agg(
            F.max("sums.doc_id").alias("doc_id"),
            F.sum("sums.n_tokens").alias("n_tokens"),
            (F.sum("sums.n_known") + F.count("base")).alias("n_known"),
            (F.sum("sums.base") + F.coalesce(F.sum("base"), none)).alias("base_score"),
            (F.sum("sums.model") + F.coalesce(F.sum(F.col("gain").cast("double")), none)).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
