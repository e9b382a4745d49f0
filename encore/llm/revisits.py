"""Completing not-modified web captures from the response they confirm.

When a page has not changed, a crawler stores a short revisit record without the page. Each
one is joined to the latest earlier full response of the same canonical URL. Their
validators must agree, and the stored headers are updated with those a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 answer that replace the stored ones.
UPDATED_BY_304 = ["cache-control", "content-location", "date", "etag", "expires", "vary"]

BUCKET = "minute"  # one URL's captures are searched per bucket of time, then carried over

RECORD_COLUMNS = ["record_id", "url", "captured_at", "kind", "headers", "digest", "payload"]


def canonical_url(url: Column) -> Column:
    """Host and path in one spelling: no scheme, user, default port, fragment or tracking
    parameters, parameters in order, no trailing slash. Null stays null."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i:https?)://(?:[^/?@]*@)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":(80|443)$|\.$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(r"^(?i:utm_\w+|gclid|fbclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header (names in lower case), or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """Stored headers, with those that a 304 may change taken from ``update`` if it has them."""
    update = F.filter(F.coalesce(update, F.array().cast("array<struct<name:string,value:string>>")),
                      lambda h: F.lower(h["name"]).isin(UPDATED_BY_304))
    names = F.transform(update, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(
        F.array_contains(names, F.lower(h["name"])), F.lit(False))), update)


def _latest_earlier(events: DataFrame) -> DataFrame:
    """Revisits with ``seen``, the latest response strictly before each.

    A URL that holds much of the table is cut by time: the last response of each bucket is
    carried to later buckets, so no task needs all captures of one URL.
    """
    events = events.withColumn("bucket", F.date_trunc(BUCKET, "captured_at"))
    response = F.when(F.col("kind") == "response",
                      F.struct("captured_at", "record_id", "etag", "modified", "digest"))
    last = events.groupBy("page", "bucket").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("page", "bucket", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # Captures of the same moment are no earlier than each other.
    before = (Window.partitionBy("page", "bucket").orderBy(F.unix_micros("captured_at"))
              .rangeBetween(Window.unboundedPreceding, -1))
    near = events.withColumn("near", F.max(response).over(before)).where("kind = 'revisit'")
    return (near.join(carried, ["page", "bucket"])
            .withColumn("seen", F.coalesce("near", "carried")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit record with the page and headers of the response it confirms.

    ``records`` has record_id, url, captured_at, kind (response or revisit), headers (array
    of name and value), digest (of the payload) and payload. Returns record_id, url,
    captured_at, response_id, outcome, headers and payload. ``outcome`` is ``resolved``;
    ``changed`` if the ETags differ (without them Last-Modified, then digests);
    ``unverified`` if the two share no validator; ``missing`` without an earlier response.
    Payload and merged headers are given for resolved and unverified ones. Of responses of
    one moment the highest record_id counts. Null URLs or times match nothing; repeated
    revisits are resolved each; a record_id should name one response. Other kinds and
    columns are ignored.
    """
    tag = lambda h: F.regexp_replace(header(h, "etag"), r"^\s*W/|\s+$", "")
    events = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", canonical_url(F.col("url")).alias("page"), "captured_at", "kind",
        F.when(F.col("kind") == "revisit", F.col("headers")).alias("update"),
        tag(F.col("headers")).alias("etag"), header(F.col("headers"), "last-modified").alias("modified"),
        "digest")
    known = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    found = _latest_earlier(events.where(known))
    same = F.coalesce(F.col("etag") == F.col("seen.etag"), F.col("modified") == F.col("seen.modified"),
                      F.col("digest") == F.col("seen.digest"))
    outcome = (F.when(F.col("seen").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    found = found.select("record_id", "url", "captured_at", "update",
                         F.col("seen.record_id").alias("response_id"), outcome.alias("outcome"))
    lost = events.where(~known & (F.col("kind") == "revisit")).select(
        "record_id", "url", "captured_at", "update", F.lit(None).cast(found.schema["response_id"].dataType)
        .alias("response_id"), F.lit("missing").alias("outcome"))
    full = records.where("kind = 'response'").select(
        F.col("record_id").alias("stored_id"), F.col("headers").alias("stored"), "payload")
    usable = F.when(F.col("outcome").isin("resolved", "unverified"), F.col("response_id"))
    return (found.unionByName(lost).withColumn("wanted", usable)
            .join(full, F.col("wanted") == F.col("stored_id"), "left")
            .select("record_id", "url", "captured_at", "response_id", "outcome",
                    F.when(F.col("stored_id").isNotNull(), merged_headers(F.col("stored"), F.col("update")))
                    .otherwise(F.col("update")).alias("headers"), "payload"))
