"""Fingerprint documents by their terms of middling frequency (I-Match).

Terms that are neither common nor rare among all documents form the lexicon. Its
size is bounded: a term in it stands in at least ``MIN_SHARE`` of the documents, so
there are at most the mean number of distinct terms divided by that share, however
many documents there are. The lexicon is dealt into random subsets of falling size,
and each subset's code is a hash of the document's sorted terms in it. Equal texts
agree in all codes; the share of equal codes tells how alike two texts are, small
subsets serving long texts and large subsets short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from linewise.llm.tables import save

MIN_SHARE, MAX_SHARE = 0.004, 0.1
LEVELS, SLOTS = 6, 12


def terms(text: Column) -> Column:
    """Hashes of the distinct white-space separated terms of a text, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame) -> DataFrame:
    """One row with ``lexicon``, the sorted terms in the band, from all documents."""
    total = docs.agg(F.count("*").alias("n"))
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.join(F.broadcast(total), F.expr(f"count >= {MIN_SHARE} * n and count <= {MAX_SHARE} * n"))
    return band.agg(F.array_sort(F.collect_list("term")).alias("lexicon"))


def _dealt(own: Column, lexicon: Column) -> Column:
    """The terms in the lexicon, sorted, each with its subset."""

    def subset(t: Column) -> Column:
        zeros = F.bit_count(t.bitwiseAND(-t) - 1)  # that the hash ends in
        return (F.least(zeros, F.lit(LEVELS - 1)) * SLOTS + F.pmod(F.shiftright(t, 20), F.lit(SLOTS))).cast("int")

    return F.transform(F.array_intersect(lexicon, own), lambda t: F.struct(subset(t).alias("subset"), t.alias("term")))


def _codes(dealt: Column, own: Column) -> Column:
    """One number per lexicon subset, null where the text has none of its terms.

    A text without any term of the lexicon has a code of all its terms instead.
    """
    numbers = F.sequence(F.lit(0), F.lit(LEVELS * SLOTS - 1))
    held = F.transform(numbers, lambda k: F.filter(dealt, lambda t: t["subset"] == k))
    whole = F.array_repeat(F.hash(F.array_sort(own)), LEVELS * SLOTS)
    return F.when(F.size(dealt) == 0, whole).otherwise(F.transform(held, lambda s: F.when(F.size(s) > 0, F.hash(s))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal codes among the subsets that either text has terms of, from 0 to 1."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    met = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(met, F.lit(1)))


def as_text(fingerprint: Column) -> Column:
    """The codes as fixed-width hexadecimal text, dashes for subsets without terms."""
    shown = F.transform(fingerprint, lambda c: F.when(c.isNull(), "--------").otherwise(F.lpad(F.lower(F.hex(c.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")))
    return F.array_join(shown, "")


def fingerprint(docs: DataFrame, lexicon: DataFrame, **texts: str) -> DataFrame:
    """``docs`` with a column of codes for each named text column, as ``codes="text"``.

    Null and empty texts share one fingerprint. Rows are not moved.
    """
    joined = docs.crossJoin(F.broadcast(lexicon.select(F.col("lexicon").alias("_lexicon"))))  # one row of bounded size
    joined = joined.withColumns({f"_own_{name}": terms(F.col(text)) for name, text in texts.items()})
    joined = joined.withColumns({f"_dealt_{name}": _dealt(F.col(f"_own_{name}"), F.col("_lexicon")) for name in texts})
    joined = joined.withColumns({name: _codes(F.col(f"_dealt_{name}"), F.col(f"_own_{name}")) for name in texts})
    return joined.drop("_lexicon", *[f"{step}_{name}" for step in ("_own", "_dealt") for name in texts])


def next_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``next_id``: the next smaller id; the smallest is followed by the largest.

    Also ``n_chars``, the length of the document's text. Ids are sorted in ranges, and
    only the first id of each range is compared across ranges.
    """
    ids = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    ids = save(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "fingerprints")
    edges = ids.groupBy("part").agg(F.max("doc_id").alias("last"))
    by_part = Window.orderBy("part")  # one row per range
    largest = F.max("last").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    edges = edges.select("part", F.coalesce(F.lag("last").over(by_part), largest).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("inside", inside).join(F.broadcast(edges), "part").select(
        "doc_id", "n_chars", F.coalesce("inside", "before").alias("next_id")
    )


def with_half_replaced(docs: DataFrame) -> DataFrame:
    """Each document with ``edited``: its second half replaced by the beginning of the next one.

    Returns ``doc_id``, ``next_id``, ``n_chars``, ``text`` and ``edited``. Only as much of
    the next document as is needed is moved.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = save(next_documents(docs), "fingerprints")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("owner"), F.expr("n_chars div 2").alias("need"))
    heads = texts.join(wanted, "doc_id").select(F.col("owner").alias("doc_id"), F.expr("left(text, int(need))").alias("head"))
    order = order.select("doc_id", "next_id", "n_chars")
    return texts.join(heads, "doc_id").join(order, "doc_id").withColumn(
        "edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), head)")
    ).select("doc_id", "next_id", "n_chars", "text", "edited")
