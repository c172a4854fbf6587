"""Give "not modified" web-archive records the full response they stand for.

A crawler that is told a page has not changed stores a revisit record without content.
Its content is that of the latest earlier full response for the same canonical URL, if
the validators agree. The search is an as-of join without pairs: records of a URL are
read in time order, carrying the last response on. A URL that is crawled very often is
split by hour, with one carried response per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields of a 304 response that replace the stored ones (HTTP semantics, "304 Not Modified").
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, trailing slash and tracking fields.

    The host is in lower case and query fields are sorted.
    """
    plain = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), "/+$", "")
    fields = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda f: (f != "") & ~F.rlike(f, F.lit("^utm_"))))
    return F.concat(host, path, F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise(""))


def _tag(headers: Column) -> Column:
    return F.regexp_replace(F.try_element_at(headers, F.lit("etag")), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response it refers to.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``,
    ``fetched_at``, ``status``, ``headers`` (map with lower-case names), ``digest`` and
    ``payload``. Returns ``record_id``, ``url``, ``fetched_at``, ``outcome``,
    ``response_id``, ``headers``, ``digest`` and ``payload``. The outcome is ``resolved``;
    ``changed`` where entity tag, digest or date of change (the first that both sides have)
    differ; or ``missing`` without an earlier response with status 200. Only resolved rows
    have content. Among responses of one instant the larger id counts; a response of the
    revisit's own instant counts as earlier. Null URLs and times are never matched.
    A response that is stored twice counts once; a revisit that is stored twice gets two rows.
    """
    facts = F.struct("fetched_at", "record_id", "digest", _tag(F.col("headers")).alias("etag"),
                     F.try_element_at("headers", F.lit("last-modified")).alias("modified"))
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("fetched_at").isNotNull()
    rows = records.select(
        "record_id", "kind", "url", "fetched_at", "digest", canonical_url(F.col("url")).alias("key"),
        F.date_trunc("hour", "fetched_at").alias("hour"), _tag(F.col("headers")).alias("etag"),
        F.try_element_at("headers", F.lit("last-modified")).alias("modified"), F.when(full, facts).alias("full"),
        F.when(F.col("kind") == "revisit", F.map_filter("headers", lambda k, v: k.isin(*UPDATED_HEADERS))).alias("updates"),
    ).where("kind = 'revisit' or full is not null")
    known = rows.where("key is not null and fetched_at is not null")
    hours = known.groupBy("key", "hour").agg(F.max("full").alias("latest"))
    earlier = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("key", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("key", "hour").orderBy("fetched_at", F.col("full").isNull(), "record_id")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = known.join(hours, ["key", "hour"]).withColumn("match", F.coalesce(F.last("full", ignorenulls=True).over(inside), "carried"))
    lost = rows.where("key is null or fetched_at is null").withColumn("match", F.lit(None).cast(known.schema["full"].dataType))
    columns = ["record_id", "url", "fetched_at", "digest", "etag", "modified", "updates", "match"]
    found = found.select("kind", *columns).unionByName(lost.select("kind", *columns)).where("kind = 'revisit'")
    agree = F.coalesce(F.col("etag") == F.col("match.etag"), F.col("digest") == F.col("match.digest"), F.col("modified") == F.col("match.modified"), F.lit(True))
    found = found.select(
        "record_id", "url", "fetched_at", "updates",
        F.when(F.col("match").isNull(), "missing").when(agree, "resolved").otherwise("changed").alias("outcome"),
        F.when(F.col("match").isNotNull() & agree, F.col("match.record_id")).alias("response_id"),
    )
    content = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "digest", "payload")
    content = content.dropDuplicates(["response_id"])
    kept = F.map_filter("stored", lambda k, v: ~F.coalesce(F.map_contains_key("updates", k), F.lit(False)))
    merged = F.map_concat(kept, F.coalesce("updates", F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))))
    return found.join(content, "response_id", "left").select(
        "record_id", "url", "fetched_at", "outcome", "response_id", merged.alias("headers"), "digest", "payload"
    )
