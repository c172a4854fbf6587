"""Find personal data by fixed forms, then by the contexts in which it stands.

E-mail addresses, IP addresses, card and phone numbers are found by their form. These
sure finds are seeds: the two words before them are patterns, and a pattern is worth
as much as the share of all its occurrences that known data follows. Trusted patterns
mark further identifiers that no form describes, their values lead to more patterns,
and so on until nothing new is learned. Every step is a join or an aggregation over tables
of patterns and finds; texts are read to list them, and to count the few patterns that
stand before known data and unknown identifiers alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.tables import save

# Each form starts where no earlier start of the same run could match, so long runs cost no retries.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Something a form must contain; texts without it are not searched.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
# What may turn out to be an identifier: a word with some digits, without trailing punctuation.
IDENTIFIER = r"(?<!\S)(?=\S*[0-9]\S*[0-9]\S*[0-9])\S*[^\s.,;:!?)]"

MIN_VALUES = 3
MIN_TRUST = 0.5
# Places in the table that tells most word pairs of a text from the patterns looked for.
SLOTS = 1 << 16
# Shares of the texts (one in so many) in which patterns are counted, one after the other.
SHARES = (64, 8, 1)


def _matches(text: Column, form: str, kind: int | None) -> Column:
    """All matches of ``form``: ``kind``, ``number``, ``value``, and the ``gap`` and ``context`` before.

    The gap is the number of code points since the match before; the context is a hash of
    the last two words in it, null where there are fewer.
    """
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    before = F.split(text, form, -1)
    kind_ = F.lit(kind).cast("int").alias("kind")

    def match(pair: Column, number: Column) -> Column:
        words = F.lower(F.reverse(F.regexp_extract(F.reverse(pair["before"]), r"^\s+\S+\s+\S+", 0)))
        context = F.when(words != "", F.xxhash64(F.regexp_replace(words, r"\s+", " ")))
        return F.struct(kind_, number.alias("number"), pair["value"].alias("value"), F.length(pair["before"]).alias("gap"), context.alias("context"))

    pairs = F.zip_with(found, F.slice(before, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("before")))
    none = F.array().cast("array<struct<kind:int,number:int,value:string,gap:int,context:bigint>>")
    return F.when(F.rlike(text, F.lit(form)), F.transform(pairs, match)).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(F.concat(F.lit("0"), F.ltrim(p, F.lit("0"))).try_cast("long") <= 255, F.lit(False)))
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), luhn % 10 == 0).otherwise(F.lit(False))


def _finds(docs: DataFrame) -> DataFrame:
    """Every find by form and every other identifier of ``docs``, one per row, with its context.

    Columns are ``doc_id``, ``kind`` (null for the latter), ``start``, ``end``, ``value`` and
    ``context``. Positions are running sums over a document's matches, so they take time in
    proportion to their number.
    """
    text = F.col("text")
    forms = []
    for number, (kind, form) in enumerate(FORMS.items()):
        forms.append(_matches(F.when(F.contains(text, F.lit(HINTS[kind])), text) if kind in HINTS else text, form, number))
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = docs.select("doc_id", "row", F.explode(F.concat(*forms, _matches(text, IDENTIFIER, None))).alias("m"))
    rows = rows.select("doc_id", "row", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far).cast("int"))
    rows = rows.withColumn("start", F.col("end") - F.length("value"))
    valid = F.col("kind").isNull()
    for number, kind in enumerate(FORMS):
        valid = valid | ((F.col("kind") == number) & _valid(kind, F.col("value")))
    # Identifiers that a form has found, in whole or in part, are no news.
    by_start = Window.partitionBy("row").orderBy("start")
    ended = F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    begins = F.min(F.when(F.col("kind").isNotNull(), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    rows = rows.where(valid).withColumns({"ended": ended, "begins": begins})
    free = (F.coalesce("ended", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("begins") >= F.col("end"), F.lit(True))
    return rows.where(F.col("kind").isNotNull() | free).select("doc_id", "kind", "start", "end", "value", "context")


def _occurrences(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the contexts stands in the texts, whatever follows.

    Pairs of words whose slot no context has are passed over inside the text.
    """
    slot = F.pmod("context", F.lit(SLOTS))
    table = bytearray(SLOTS)
    for row in contexts.select(slot.cast("int").alias("slot")).distinct().collect():  # SLOTS rows at most
        table[row["slot"]] = 1
    wanted = F.lit(bytes(table))
    words = docs.select(F.split(F.lower("text"), r"\s+").alias("w")).where(F.size("w") > 2)
    pairs = F.transform(F.sequence(F.lit(1), F.size("w") - 2), lambda i: F.xxhash64(F.concat(F.get("w", i - 1), F.lit(" "), F.get("w", i), F.lit(" "))))
    pairs = F.filter(pairs, lambda h: F.substring(wanted, F.pmod(h, F.lit(SLOTS)).cast("int") + 1, F.lit(1)) == F.lit(b"\1"))
    counts = words.select(F.explode(pairs).alias("context")).groupBy("context").agg(F.count("*").alias("seen"))
    return counts.join(contexts, "context")


def _plausible(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Total occurrences ``seen`` of the contexts (``context``, ``finds``) that can ever be trusted.

    A pattern stands at least as often in all texts as in some of them. If the finds behind it,
    known or not, are too few for what a part of the texts shows, more texts can't change that;
    so common pairs of words are settled early, and only rare ones are counted everywhere.
    """
    for share in SHARES:
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0) if share > 1 else docs
        seen = contexts.join(_occurrences(part, contexts.select("context")), "context", "left").fillna(0, ["seen"])
        contexts = save(seen.where(F.col("finds") >= MIN_TRUST * F.col("seen")), "personal-data")
        if share > 1:
            contexts = contexts.drop("seen")
    return contexts.select("context", "seen")


def discover(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All finds and the values that trusted patterns point to.

    Returns the written table of finds and a table of ``value`` and ``kind``. A pattern
    is trusted with ``MIN_VALUES`` different known values behind it and when known data
    of one kind follows at least ``MIN_TRUST`` of its occurrences.
    """
    finds = save(_finds(docs), "personal-data")
    placed = finds.where("context is not null").select("context", "value", "kind")
    # Only a pattern that also stands before something unknown can teach anything.
    open_ = placed.groupBy("context").agg(F.count("*").alias("finds"), F.count_if(F.col("kind").isNull()).alias("open")).where("open > 0")
    edges = save(placed.join(open_.select("context", "finds"), "context"), "personal-data")
    learned = save(edges.where("false").select("value", "kind"), "personal-data")
    seen = save(edges.where("false").select("context", F.lit(0).cast("long").alias("seen")), "personal-data")
    values, before = F.count_distinct("value").alias("values"), 0
    judged = seen.select("context")
    while True:
        known = edges.join(learned.withColumnRenamed("kind", "learned"), "value", "left").withColumn("kind", F.coalesce("kind", "learned"))
        patterns = known.where("kind is not null").groupBy("context", "kind").agg(values, F.count("*").alias("n"), F.first("finds").alias("finds"))
        patterns = save(patterns.where(F.col("values") >= MIN_VALUES), "personal-data")
        new = save(patterns.select("context", "finds").distinct().join(judged, "context", "left_anti"), "personal-data")
        if not new.isEmpty():
            seen = save(seen.union(_plausible(docs, new)), "personal-data")
            judged = save(judged.union(new.select("context")), "personal-data")
        trust = (F.col("n") / F.col("seen")).alias("trust")
        trusted = patterns.join(seen, "context").select("context", "kind", trust).where(F.col("trust") >= MIN_TRUST)
        marked = edges.where("kind is null").drop("kind").join(trusted, "context")
        learned = save(marked.groupBy("value").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind")), "personal-data")
        found = learned.count()
        if found <= before:
            return finds, learned
        before = found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of ``kind`` (a position in ``FORMS``), ``start`` and ``end`` in code
    points, sorted; ``base`` has the finds by form, ``spans`` adds those by context. Null
    and empty texts have none. Documents are matched by ``doc_id``; a repeated id gets a
    row with the finds of all its rows. Other columns are ignored.
    """
    finds, learned = discover(docs.select("doc_id", "text"))
    all_finds = finds.join(learned.withColumnRenamed("kind", "learned"), "value", "left")
    span = F.struct(F.coalesce("kind", "learned").alias("kind"), "start", "end")
    grouped = all_finds.where("kind is not null or learned is not null").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind").isNotNull(), span))).alias("base"), F.array_sort(F.collect_set(span)).alias("spans")
    )
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    rows = docs.select("doc_id").distinct().join(grouped, "doc_id", "left")
    return rows.select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, FORMS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find replaced by its kind in brackets, such as ``[EMAIL]``.

    Texts without finds and all other columns stay as they are; ``n_chars``, if there
    is one, follows the text.
    """
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in FORMS))
    spans = find_personal_data(docs).select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")
    # Overlapping finds are cut once, under the first one's name.
    order = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(earlier <= F.col("start"), F.lit(True)).cast("int"))
    spans = spans.withColumn("cut", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = spans.groupBy("doc_id", "cut").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "end", "kind")).alias("kind"))
    cuts = cuts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("_cuts"))
    rows = docs.join(cuts, "doc_id", "left")

    def piece(s: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.try_element_at("_cuts", F.greatest(i, F.lit(1)))["end"])
        return F.concat(F.substring("text", start + 1, s["start"] - start), F.get(names, s["kind"]))

    rest = F.substring("text", F.try_element_at("_cuts", F.lit(-1))["end"] + 1, F.length("text"))
    masked = F.when(F.size("_cuts") > 0, F.concat(F.array_join(F.transform("_cuts", piece), ""), rest)).otherwise(F.col("text"))
    rows = rows.withColumn("text", masked)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
