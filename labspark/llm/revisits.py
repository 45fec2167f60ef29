"""Web-archive revisits ("304 not modified") resolved to the response they stand for.

A revisit has no content.  It means the latest earlier full response of the same
canonical URL, if the validators agree.  The join goes by order, not by pairs:
records are range-partitioned by URL and time, each takes the last response
before it in its range, and the first records of a range take it from the ranges
before.  So one URL with very many captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.llm.storage import finished

#: Headers that a 304 response may replace (RFC 9110, section 15.4.5), besides Last-Modified.
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
#: Query parameters that do not choose the content.
IGNORED_PARAMETERS = "^(utm_[^=]*|ref|sid|sessionid|phpsessid|jsessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host and path in one spelling: no scheme, default port, www, fragment or tracking; parameters sorted."""
    plain = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(IGNORED_PARAMETERS)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers with a value, names in lower case; of names that are then equal the greatest value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    valued = F.filter(entries, lambda e: e["value"].isNotNull())
    lower = F.array_distinct(F.array_sort(F.transform(valued, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))))
    return F.filter(lower, lambda e: F.size(F.filter(lower, lambda o: (o["key"] == e["key"]) & (o["value"] > e["value"]))) == 0)


def _value(headers: str, name: str) -> Column:
    return F.get(F.filter(F.col(headers), lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """For each revisit the response that it stands for, and the headers of both merged.

    ``records`` needs record_id (long), url, captured_at (timestamp), kind
    (``response`` or ``revisit``) and headers (map of strings).  Returns
    record_id, url_key, response_id, status and headers.  status is ``resolved``,
    ``changed`` (ETag, or without one Last-Modified, differs) or ``missing`` (no
    earlier response); the last two have no headers.  At equal times the smaller
    record_id is earlier.  Records without url or time are never joined: such
    revisits are ``missing``.  Other kinds and columns are ignored.
    """
    rows = records.where("kind in ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind", _lower_names(F.col("headers")).alias("headers")
    )
    order = ["url_key", "captured_at", "record_id"]
    placed = rows.where("url_key is not null and captured_at is not null").repartitionByRange(*order)
    placed = finished(placed.withColumn("part", F.spark_partition_id()))
    response = F.when(F.col("kind") == "response", F.struct(F.col("record_id").alias("id"), F.col("headers").alias("headers")))
    last = placed.groupBy("url_key", "part").agg(F.max_by(response, F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))).alias("last"))
    parts = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select("url_key", "part", F.last("last", ignorenulls=True).over(parts).alias("before")).where("before is not null")
    within = Window.partitionBy("url_key", "part").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        placed.withColumn("found", F.last(response, ignorenulls=True).over(within)).where("kind = 'revisit'")
        .join(before, ["url_key", "part"], "left").withColumn("found", F.coalesce("found", "before"))
        .select("record_id", "url_key", F.col("headers").alias("own"), F.col("found.id").alias("response_id"), F.col("found.headers").alias("stored"))
    )
    lost = rows.where("kind = 'revisit' and (url_key is null or captured_at is null)")
    found = found.unionByName(lost.select("record_id", "url_key", F.col("headers").alias("own")), allowMissingColumns=True)

    tag = lambda side: F.regexp_replace(_value(side, "etag"), "^W/", "")
    same = F.coalesce(tag("own") == tag("stored"), _value("own", "last-modified") == _value("stored", "last-modified"), F.lit(True))
    status = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    new = F.filter("own", lambda e: e["key"].isin(PERMITTED_HEADERS))
    old = F.filter("stored", lambda e: ~F.array_contains(F.transform(new, lambda n: n["key"]), e["key"]))
    merged = F.map_from_entries(F.array_distinct(F.concat(old, new)))
    return found.withColumn("status", status).select(
        "record_id", "url_key", "response_id", "status", F.when(F.col("status") == "resolved", merged).alias("headers")
    )
