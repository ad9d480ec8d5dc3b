"""Web-archive records that only say "not modified", resolved to the response they stand for.

A crawler that gets status 304 stores no body.  Each such revisit is joined to the
latest earlier full response of the same page, its validators are checked against
that response, and the headers that a 304 may update are merged into it.

The search for the latest earlier response runs within each hour of a page, and the
last response of earlier hours is carried over from a small table of hours.  So a
page that is fetched all the time is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that describe the stored body or one connection; a 304 must not replace them.
FIXED_HEADERS = (
    "content-length", "content-encoding", "content-type", "content-range",
    "connection", "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, fragment, tracking parameters or final slash; lower-case host."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?&]+$", ""), r"/$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(bare, r"^[^/?]*", ""))


def _same_tag(a: Column, b: Column) -> Column:
    """Entity tags compare without their weakness mark."""
    return F.regexp_replace(a, "^W/", "") == F.regexp_replace(b, "^W/", "")


def _lower_names(headers: Column) -> Column:
    """Headers under lower-case names; of names that differ in case only, the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key: string, value: string>>"))
    names = F.transform(entries, lambda entry: F.lower(entry["key"]))
    first = F.filter(entries, lambda entry, at: F.array_position(names, F.lower(entry["key"])) == at + 1)
    return F.map_from_entries(F.transform(first, lambda entry: F.struct(F.lower(entry["key"]).alias("key"), entry["value"].alias("value"))))


def _merged(stored: Column, sent: Column) -> Column:
    update = F.map_filter(_lower_names(sent), lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter(_lower_names(stored), lambda name, _: ~F.map_contains_key(update, name))
    return F.map_concat(kept, update)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit: ``(record_id, url, fetched_at, outcome, refers_to, payload_digest, headers)``.

    ``records``: ``record_id``, ``url``, ``fetched_at`` timestamp, ``status`` int,
    ``etag``, ``last_modified``, ``payload_digest`` string and ``headers``
    map<string,string>.  Status 304 marks a revisit, 200 a full response; others are
    ignored.  ``outcome`` is ``resolved``, ``changed`` (a validator contradicts the
    response) or ``missing`` (no earlier response, or a revisit without URL or time).
    ``refers_to``, digest and headers are NULL unless resolved.  Of responses at one
    instant the greatest ``record_id`` counts, and a response at the revisit's own
    instant is not earlier.  Repeated revisits are all resolved.  Header names are
    lower-cased.
    """
    response = F.struct("fetched_at", "record_id", "etag", "last_modified", "payload_digest", F.map_entries("headers").alias("headers"))
    placed = records.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "fetched_at", "status", "etag", "last_modified", "payload_digest", "headers",
        canonical_url(F.col("url")).alias("page"), F.date_trunc("hour", "fetched_at").alias("hour"),
        F.when(F.col("status") == 200, response).alias("response"),
    )
    # rows of one instant form one step of the range, which ends before the revisit's instant
    instant = F.unix_micros("fetched_at")
    earlier = Window.partitionBy("page", "hour").orderBy(instant).rangeBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("latest", F.max("response").over(earlier)).where("status = 304")
    hours = placed.where("status = 200 and page is not null and hour is not null").groupBy("page", "hour").agg(F.max("response").alias("last"))
    asked = within.where("latest is null").select("page", "hour").distinct().withColumn("last", F.lit(None).cast(hours.schema["last"].dataType))
    past = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hours.unionByName(asked).groupBy("page", "hour").agg(F.max("last").alias("last"))
        .withColumn("carried", F.last("last", ignorenulls=True).over(past)).select("page", "hour", "carried")
    )
    joined = within.join(carried, ["page", "hour"], "left").withColumn("found", F.coalesce("latest", "carried"))
    agrees = (
        F.coalesce(_same_tag(F.col("etag"), F.col("found.etag")), F.lit(True))
        & F.when(F.col("etag").isNull(), F.coalesce(F.col("last_modified") == F.col("found.last_modified"), F.lit(True))).otherwise(True)
        & F.coalesce(F.col("payload_digest") == F.col("found.payload_digest"), F.lit(True))
    )
    outcome = F.when(F.col("found").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    resolved = lambda value: F.when(F.col("outcome") == "resolved", value)
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "outcome", resolved(F.col("found.record_id")).alias("refers_to"),
        resolved(F.col("found.payload_digest")).alias("payload_digest"),
        resolved(_merged(F.map_from_entries("found.headers"), F.col("headers"))).alias("headers"),
    )
