"""Fingerprints of documents that add up: a homomorphic multiset hash.

A text is the multiset of its paragraphs, cut at sentence ends and, where these
are missing, every 120 characters. Each part hashes to a wide vector, and a text's
vector is their sum modulo a power of two. So the order of parts doesn't matter, and parts are
inserted or deleted by adding or subtracting their vectors.

Four sums of 32-bit values tell texts apart. 128 sums of single bits also show how
alike two texts are: each is a random walk over the parts, and the steps that
two texts share cancel out in the difference.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = r"[^\n.!?]{1,120}[\n.!?]*|[\n.!?]+"
_WORD = 0xFFFFFFFF
_TWO_BITS = 0x0000000100000001


def _sums(part: Column) -> list[Column]:
    """The vector's entries as sums over parts: the number of parts, four 32-bit sums, and 64 pairs of bit counts.

    A text has fewer than 2**31 parts, so that neither sum nor pair can overflow.
    """
    hashes = [F.xxhash64(part), F.xxhash64(F.lit("second"), part)]
    wide = [half for h in hashes for m in [F.xxhash64(h, hashes[1])] for half in (m.bitwiseAND(F.lit(_WORD)), F.shiftrightunsigned(m, 32))]
    bits = [F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_TWO_BITS)) for h in hashes for i in range(32)]
    return [F.count(part)] + [F.coalesce(F.sum(F.when(part.isNotNull(), x)), F.lit(0)) for x in wide + bits]


def multiset_vectors(texts: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` and ``vector``, an array of longs: the sum over all parts of ``text`` with these keys.

    A null text, like an empty one, adds nothing. Vectors of disjoint sets of texts can be added by :func:`add_vectors`.
    """
    parts = texts.select(*keys, F.explode_outer(F.regexp_extract_all("text", F.lit(PART), F.lit(0))).alias("part"))
    return parts.groupBy(*keys).agg(F.array(*_sums(F.col("part"))).alias("vector"))


def add_vectors(one: Column, two: Column) -> Column:
    """The vector of both multisets together."""
    return F.zip_with(one, two, lambda a, b: a + b)


def subtract_vectors(one: Column, two: Column) -> Column:
    """The vector of the first multiset without the parts of the second, which it must hold."""
    return F.zip_with(one, two, lambda a, b: a - b)


def fingerprint(vector: Column) -> Column:
    """A vector as text: its 32-bit sums modulo 2**32 and its bit counts modulo 2**16, in hexadecimal digits."""
    digits = lambda x, n: F.lpad(F.hex(x), n, "0")
    wide = F.transform(F.slice(vector, 2, 4), lambda x: digits(x.bitwiseAND(F.lit(_WORD)), 8))
    counts = F.transform(F.slice(vector, 6, 64), lambda x: digits(x.bitwiseAND(F.lit(0x0000FFFF0000FFFF)), 12))
    return F.concat(F.array_join(wide, ""), F.array_join(counts, ""))


def _walks(vector: Column) -> Column:
    """For each bit: parts that have it less parts that don't."""
    return F.flatten(
        F.transform(
            F.slice(vector, 6, 64),
            lambda x: F.array(2 * x.bitwiseAND(F.lit(_WORD)) - vector[0], 2 * F.shiftrightunsigned(x, 32) - vector[0]),
        )
    )


def _product(one: Column, two: Column) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)


def likeness(one: Column, two: Column) -> Column:
    """How alike two vectors' texts are: 1 if equal, about 0 without common parts, else about the share of common parts."""
    a, b = _walks(one), _walks(two)
    size = _product(a, a) + _product(b, b)
    return F.when(one == two, 1.0).when(size > 0, F.least(F.greatest(2 * _product(a, b) / size, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document, and an edited form of it that takes its second half from the next one.

    The next document is the one with the next larger doc_id, and the first one for
    the last. Of a text of n characters, the last floor(n / 2) are replaced by as many from the
    start of the next text, or by all of it if it is shorter.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``; the last two are the :func:`likeness` to the edited and to
    the next text. Null texts are empty. Rows without a doc_id have no place in the order and are left out; rows that
    repeat one follow each other by their texts. Other columns are ignored.

    Documents are dealt to ranges of ids with about equally many each, and only a range's
    last one needs a text from elsewhere: the head of the next range.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = texts.select(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or []
    bounds = sorted(set(bounds))
    span = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    dealt = texts.withColumn("span", span)

    # one short row for each range, so its order needs no more than one task
    heads = dealt.groupBy("span").agg(F.min("doc_id").alias("doc_id"))
    heads = heads.join(dealt.select("doc_id", "text"), "doc_id").groupBy("span").agg(F.min("text").alias("head"))
    in_order = Window.orderBy("span")
    first = F.first("head").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("span", F.coalesce(F.lead("head").over(in_order), first).alias("head"))

    within = Window.partitionBy("span").orderBy("doc_id", "text")
    placed = dealt.withColumn("place", F.row_number().over(within)).withColumn("following", F.lead("text").over(within))
    joined = placed.join(heads, "span")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.coalesce("following", "head"), F.lit(1), half))
    forms = joined.select(
        "span", "place", "doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"),
        F.when(F.col("following").isNull(), F.col("head")).alias("next"),
    ).withColumn("edited_sha256", F.sha2("edited", 256))
    keys = ["span", "place", "doc_id", "n_chars", "edited_sha256"]
    each = forms.select(*keys, F.explode(F.array(*(F.struct(F.lit(x).alias("form"), F.col(x).alias("text")) for x in ("text", "edited", "next")))).alias("x"))
    vectors = multiset_vectors(each.select(*keys, "x.form", "x.text"), *keys, "form")
    both = vectors.groupBy(*keys).agg(*(F.max(F.when(F.col("form") == x, F.col("vector"))).alias(x) for x in ("text", "edited", "next")))
    following = F.coalesce(F.lead("text").over(Window.partitionBy("span").orderBy("place")), "next")
    return both.withColumn("next", following).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next")).alias("near_next"),
    )
