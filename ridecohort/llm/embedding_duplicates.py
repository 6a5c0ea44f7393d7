"""Near-duplicate embeddings by a pivot-permutation index.

A few hundred reference vectors, the pivots, describe every other vector by the order in
which it is near to them. Two vectors with a cosine of 0.93 or more order their
nearest pivots much alike, so one stands in an inverted list that the other looks up. In
each list the pivots that two vectors share are counted, and the cosine decides about pairs that share enough.

Copies are gathered first. Vectors with the same two nearest pivots are compared with
the centre of the densest group among them, and those within half the largest angle of a link
form a class: any two of them are linked, so their links are counted and
never listed. Classes then go through the index like single vectors. Angles between centres settle nearly all
pairs of classes at once; only for the rest are the members compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecohort.llm.components import components
from ridecohort.session import shared_root

LEAST_COSINE = 0.93
MOST_PIVOTS = 8192
"""Bounds the pivots that every task holds. Beyond some 60 million vectors the lists grow instead."""
SPREAD = 0.8
"""No two pivots have a larger cosine, so that a large group of copies does not take them all."""
SHARED = 2
"""Nearest pivots that two vectors must have in common."""
SAMPLE = 32
"""Vectors that the centre of a group of copies is found from."""
BLOCK_ROWS = 2000
"""Longer lists are compared in blocks of about this many vectors, each pair of blocks in a task of its own."""
PAIRS_AT_ONCE = 1 << 15
MARGIN = 1e-6
"""Angles this close to a bound leave the decision to the members."""


def unit_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as unit vectors in double precision."""
    if not len(column):
        return np.zeros((0, 1))
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(1, keepdims=True)
    rows = rows / largest
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def choose_pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """Pivots for an index of ``rows`` vectors, from a sample of four times as many.

    Their number grows with the square root of ``rows``, up to :data:`MOST_PIVOTS`.
    """
    wanted = min(32 + math.isqrt(rows), MOST_PIVOTS)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(4 * wanted)
    candidates = unit_rows(sample.toArrow().column(0).combine_chunks())
    pivots, count = np.zeros((wanted, candidates.shape[1])), 0
    for row in candidates:
        if count < wanted and (pivots[:count] @ row <= SPREAD).all():
            pivots[count] = row
            count += 1
    return pivots[:count]


def lists_looked_up(pivots: int) -> int:
    """Lists that a vector looks into: with more pivots, orders differ more, and links stand further down in them."""
    return max(4, math.ceil(math.log2(max(pivots, 1))) - 3)


def _near(vectors: pa.Array, pivots: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest pivots of every vector, in order."""
    closeness = unit_rows(vectors) @ pivots.T if len(vectors) else np.zeros((0, len(pivots)))
    return np.argsort(-closeness, axis=1, kind="stable")[:, :count].astype(np.int32)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _kind(table: DataFrame) -> str:
    """The type of ``table``'s embeddings, which centres get too."""
    return table.schema["embedding"].dataType.simpleString()


def _placed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the two nearest pivots to ``(vec_id, label, embedding)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _near(batch.column(2), pivots, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near[:, 0]), pa.array(near[:, -1])], [*batch.schema.names, "first", "second"])

    return vectors.mapInArrow(read, f"vec_id long, label string, embedding {_kind(vectors)}, first int, second int")


def _centres(placed: DataFrame, reach: float) -> DataFrame:
    """The centre of the densest group of copies at each place that has any, from a bounded sample."""
    place, order = ["label", "first", "second"], F.xxhash64("vec_id")
    sampled = placed.groupBy(*place, F.pmod(order, F.lit(SAMPLE)).alias("slot")).agg(F.min_by("embedding", F.struct(order, "vec_id")).alias("one"))
    groups = sampled.groupBy(*place).agg(F.collect_list("one").alias("some")).filter(F.size("some") > 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for some in batch.column(3):
                rows = unit_rows(some.values)
                close = rows @ rows.T >= math.cos(2 * reach)
                members = close[close.sum(1).argmax()]
                found.append(rows[members].mean(0) if members.sum() > 1 else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, batch.column(3).type.value_type)], [*place, "centre"])

    return groups.mapInArrow(read, f"label string, first int, second int, centre {_kind(placed)}").filter("centre IS NOT NULL")


def _members(placed: DataFrame, reach: float) -> DataFrame:
    """Adds ``centre`` and the angle to it to all vectors within ``reach`` of the one at their place.

    ``(label, first, second, alone)`` names the class; a vector that is in none is a class of its own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.full(len(batch), np.inf)
            has = np.flatnonzero(batch.column(5).is_valid())
            if len(has):
                pairs = batch.take(pa.array(has))
                apart[has] = _angle(np.einsum("ij,ij->i", unit_rows(pairs.column(2)), unit_rows(pairs.column(5))))
            yield batch.append_column("apart", pa.array(apart))

    found = placed.join(_centres(placed, reach), ["label", "first", "second"], "left").select(*placed.columns, "centre")
    inside = F.col("apart") <= reach
    return found.mapInArrow(
        read, f"vec_id long, label string, embedding {_kind(placed)}, first int, second int, centre {_kind(placed)}, apart double"
    ).select(
        "vec_id",
        "label",
        "embedding",
        F.when(inside, F.col("first")).otherwise(-1).alias("first"),
        F.when(inside, F.col("second")).otherwise(-1).alias("second"),
        F.when(inside, 0).otherwise(F.col("vec_id")).alias("alone"),
        F.when(inside, F.col("centre")).alias("centre"),
        F.when(inside, F.col("apart")).otherwise(0.0).alias("apart"),
    )


CLASS = ["label", "first", "second", "alone"]


def _classes(members: DataFrame, pivots: np.ndarray) -> DataFrame:
    """One row per class, named ``own`` after its smallest vec_id, with the nearest pivots of its centre."""
    count = min(lists_looked_up(len(pivots)) + 4, len(pivots))
    several = F.col("members") > 1
    found = members.groupBy(*CLASS).agg(
        F.min("vec_id").alias("own"),
        F.count("*").alias("members"),
        F.max("apart").alias("apart"),
        F.any_value("centre").alias("centre"),
        F.min_by("embedding", "vec_id").alias("one"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _near(batch.column(7), pivots, count)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, count, dtype=np.int32)), pa.array(near.ravel()))
            yield batch.append_column("near", lists)

    return found.select(
        *CLASS,
        "own",
        "members",
        F.when(several, F.col("apart")).otherwise(0.0).alias("radius"),
        F.when(several, F.col("centre")).otherwise(F.col("one")).alias("embedding"),
    ).mapInArrow(
        read,
        f"label string, first int, second int, alone long, own long, members long, radius double, embedding {_kind(members)}, near array<int>",
    )


def _meet(one: DataFrame, two: DataFrame, key: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """``compare`` the rows of ``one`` with those of ``two`` that have the same key.

    Both have the same columns, the id ``own`` among them. Where many rows have a key, each side is cut into
    blocks by a hash of ``own``, and each pair of blocks is a group of its own.
    """

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))

    sizes = blocks(one, "high").join(blocks(two, "wide"), key)

    def cut(side: DataFrame, second: bool) -> DataFrame:
        own, other = ("wide", "high") if second else ("high", "wide")
        block = F.pmod(F.xxhash64("own"), F.col(own)).alias(f"{own}_block")
        spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_block")
        return side.join(sizes, key).select(*side.columns, F.lit(second).alias("second_side"), block, spread)

    def read(group: pa.Table) -> pa.Table:
        side = group.column("second_side")
        return compare(group.filter(pc.invert(side)).combine_chunks(), group.filter(side).combine_chunks())

    return cut(one, False).unionByName(cut(two, True)).groupBy(*key, "high_block", "wide_block").applyInArrow(read, FOUND)


FOUND = "one long, two long, links long"
"""Either how many links ``one`` has to others, ``two`` being one that they lead to; or, without a number, two classes to compare by member."""


def _found(one: np.ndarray, two: np.ndarray, links: np.ndarray | None) -> pa.Table:
    counts = pa.nulls(len(one), pa.int64()) if links is None else pa.array(links, pa.int64())
    return pa.table({"one": pa.array(one, pa.int64()), "two": pa.array(two, pa.int64()), "links": counts})


def _counted(one: np.ndarray, two: np.ndarray, sizes_one: np.ndarray, sizes_two: np.ndarray) -> pa.Table:
    """Links between ids, summed for each id: a group of linked ones gives as many rows as it has ids, not pairs."""
    ids, at = np.unique(np.concatenate([one, two]), return_inverse=True)
    a, b = at[: len(one)], at[len(one) :]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a, sizes_two)
    np.add.at(links, b, sizes_one)
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return _found(ids, ids[root], links)
        root = least


def _list_links(limit: float, looked: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares the classes whose nearest pivot a list belongs to with all that look it up."""
    reach = math.acos(limit)

    def compare(home: pa.Table, guests: pa.Table) -> pa.Table:
        if not len(home) or not len(guests):
            return _found(np.zeros(0), np.zeros(0), None)
        ids, guest_ids = (t.column("own").to_numpy() for t in (home, guests))
        near, guest_near = (t.column("near").combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (home, guests))

        # one column for each inverted list: the product counts the lists that two classes share
        pivots, at = np.unique(np.concatenate([near, guest_near]), return_inverse=True)
        stands = np.zeros((len(near) + len(guest_near), len(pivots)), np.float32)
        np.put_along_axis(stands, at.reshape(len(stands), -1), 1, axis=1)
        alike = stands[: len(near)] @ stands[len(near) :].T >= min(SHARED, near.shape[1])

        # a pair that meets in two lists counts in that of the smaller pivot
        pivot, guest_pivot = near[0, 0], guest_near[:, 0]
        elsewhere = np.zeros(alike.shape, bool)
        for place in near[:, :looked].T:
            elsewhere |= place[:, None] == guest_pivot
        alike &= np.where(guest_pivot == pivot, ids[:, None] < guest_ids, ~elsewhere | (pivot < guest_pivot))

        unit, guest_unit = (unit_rows(t.column("embedding").combine_chunks()) for t in (home, guests))
        radius, guest_radius = (t.column("radius").to_numpy() for t in (home, guests))
        one, two = np.nonzero(alike)
        linked, unsure = np.zeros(len(one), bool), np.zeros(len(one), bool)
        for low in range(0, len(one), PAIRS_AT_ONCE):
            part = slice(low, low + PAIRS_AT_ONCE)
            i, j = one[part], two[part]
            cosine = np.einsum("ij,ij->i", unit[i], guest_unit[j])
            wide, angle = radius[i] + guest_radius[j], _angle(cosine)
            linked[part] = np.where(wide == 0, cosine >= limit, angle + wide <= reach - MARGIN)
            unsure[part] = (wide > 0) & ~linked[part] & (angle - wide <= reach + MARGIN)
        sizes, guest_sizes = (t.column("members").to_numpy() for t in (home, guests))
        i, j = one[linked], two[linked]
        return pa.concat_tables(
            [_counted(ids[i], guest_ids[j], sizes[i], guest_sizes[j]), _found(ids[one[unsure]], guest_ids[two[unsure]], None)]
        )

    return compare


def _member_links(limit: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares the vectors of two classes one by one."""

    def compare(one: pa.Table, two: pa.Table) -> pa.Table:
        if not len(one) or not len(two):
            return _found(np.zeros(0), np.zeros(0), None)
        unit, other = (unit_rows(t.column("embedding").combine_chunks()) for t in (one, two))
        i, j = np.nonzero(unit @ other.T >= limit)
        return _counted(one.column("own").to_numpy()[i], two.column("own").to_numpy()[j], np.ones(len(i), np.int64), np.ones(len(i), np.int64))

    return compare


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, label, embedding)`` of the rows that can be linked, one for each vec_id."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    some = F.exists("embedding", lambda c: c != 0)
    rows = embeddings.filter(F.coalesce(finite & some, F.lit(False))).filter("vec_id IS NOT NULL AND label IS NOT NULL")
    kind = "array<float>" if _kind(embeddings) == "array<float>" else "array<double>"
    row = F.min(F.struct(F.col("label").cast("string").alias("label"), F.col("embedding").cast(kind).alias("embedding")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row")).select("vec_id", "row.label", "row.embedding")


def embedding_duplicates(embeddings: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Group vectors of equal label that have a cosine of ``cosine`` or more.

    Returns ``(vec_id, n_links, component_id, kept)``, one row per row of ``embeddings``: the number of
    other vectors it is linked with, the smallest vec_id that links lead to, and whether that is
    its own. No pair below ``cosine`` is linked. The index finds nearly all of the others:
    some 95% of those right at 0.93, and over 99% from 0.98 on.

    Vectors link with nothing if they or their label are null, if they are empty or zero, or if they hold null or
    non-finite entries; they are kept. Rows without a vec_id have a null component_id. Rows that repeat a vec_id
    count as one vector and must be equal. Other columns are ignored, and an empty table gives an
    empty result. Vectors of different lengths raise a ValueError.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must lie between 0 and 1")
    shared_root(embeddings.sparkSession)
    vectors = usable_vectors(embeddings).checkpoint()
    rows, shortest, longest = vectors.agg(F.count("*"), F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest != longest:
        raise ValueError(f"embeddings have different lengths: {shortest}, {longest}")
    alone = embeddings.select("vec_id")
    if not rows:
        return _result(alone.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id").cast("long")}))

    pivots = choose_pivots(vectors, rows)
    looked = lists_looked_up(len(pivots))
    members = _members(_placed(vectors, pivots), math.acos(cosine) / 2 - MARGIN).checkpoint()
    classes = _classes(members, pivots).checkpoint()

    listed = classes.select("label", "own", "members", "radius", "embedding", "near")
    home = listed.withColumn("pivot", F.col("near")[0])
    guests = listed.withColumn("pivot", F.explode(F.slice("near", 1, looked)))
    found = _meet(home, guests, ["label", "pivot"], _list_links(cosine, looked)).checkpoint()

    named = members.join(classes.select(*CLASS, "own", "members"), CLASS).select("vec_id", "own", "members", "embedding")
    open_ = found.filter("links IS NULL").select("one", "two").distinct()

    def side(name: str) -> DataFrame:
        return open_.join(named.withColumnRenamed("own", name), name).select("one", "two", F.col("vec_id").alias("own"), "embedding")

    single = _meet(side("one"), side("two"), ["one", "two"], _member_links(cosine)).checkpoint()

    counted = found.filter("links IS NOT NULL")
    tied = single.select("one").distinct().join(named.select(F.col("vec_id").alias("one"), F.col("own").alias("two")), "one")
    links = counted.select("one", "two").union(single.select("one", "two")).union(tied)
    groups = components(links.toDF("a", "b"))
    of_class = counted.groupBy(F.col("one").alias("own")).agg(F.sum("links").alias("class_links"))
    of_member = single.groupBy(F.col("one").alias("vec_id")).agg(F.sum("links").alias("member_links"))
    total = F.col("members") - 1 + F.coalesce("class_links", F.lit(0)) + F.coalesce("member_links", F.lit(0))
    linked = (
        classes.select(*CLASS, "own", "members")
        .join(of_class, "own", "left")
        .join(groups.withColumnRenamed("node", "own"), "own", "left")
        .join(members.select(*CLASS, "vec_id"), CLASS)
        .join(of_member, "vec_id", "left")
        .select("vec_id", total.alias("n_links"), F.coalesce("component", "own").alias("component_id"))
    )
    return _result(
        alone.join(linked, "vec_id", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", F.col("vec_id")).cast("long").alias("component_id"),
        )
    )


def _result(linked: DataFrame) -> DataFrame:
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
