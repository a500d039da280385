"""Web archive records that only say "not modified", given their contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers that a not-modified answer may bring up to date. Others describe
#: the body of the earlier response and stay as they were.
PERMITTED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Captures of a URL within one such span are searched together. Short, so that
#: those of one busy URL spread over many tasks.
SPAN = "minute"


def canonical_url(url: Column) -> Column:
    """One spelling for a page: no scheme, "www.", default port, fragment,
    letter case in the host, or slash at the end; parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1)),
                            r"^(?:[^@]*@)?(?:www\d*\.)?(.*?)(?::(?:80|443))?$", "$1")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def header_map(block: Column) -> Column:
    """The headers of an HTTP answer by lower-case name; the last value of a
    repeated name holds, and lines without a colon are left out."""
    lines = F.filter(F.split(block, r"\r?\n"), lambda x: F.regexp_like(x, F.lit(r"^[^:\s]+:")))
    pairs = F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("name"), F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))
    return F.map_from_entries(F.filter(pairs, lambda x, i: ~F.exists(
        F.slice(pairs, i + 2, F.size(pairs)), lambda later: later["name"] == x["name"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the body of the response it refers to.

    ``records`` has ``record_id, type`` ("response" or "revisit"), ``url,
    captured_at, headers`` (the HTTP header block) and ``body``; other columns
    are ignored. Returns one row for every response and revisit with a
    record_id, repeated rows as often as they occur: ``record_id, url``
    (canonical), ``captured_at, state, source_id, headers`` (a map) and
    ``body``.

    A revisit refers to the latest response of the same canonical URL before
    it; of responses at one time, that with the largest record_id. The ETag,
    weak or strong, or if either lacks it the Last-Modified time, tells
    whether it is the same content. If so its state is "resolved": it gets
    that response's body and headers, brought up to date by those that a
    not-modified answer may change. Otherwise it keeps its own headers, has no
    body and is "changed"; "unverified" if they share no validator; or
    "unmatched" without an earlier response, a URL or a time. Responses are
    "full".

    Of responses that share record_id, URL and time, the one with the largest
    headers, then body, is referred to.

    The as-of join works on keys only, each once. Within a minute it is a
    window over a URL's captures; across minutes a window over one row per
    minute, so captures of one busy URL spread over many tasks.
    """
    parsed = records.where("record_id is not null and type in ('response', 'revisit')").select(
        "record_id", "type", canonical_url(F.col("url")).alias("url"), "captured_at",
        F.coalesce("headers", F.lit("")).alias("headers"), "body")
    keys = (parsed.where("url is not null and captured_at is not null")
            .select("record_id", "type", "url", "captured_at").distinct()
            .withColumn("span", F.date_trunc(SPAN, "captured_at"))
            .withColumn("response", F.when(F.col("type") == "response", F.struct("captured_at", "record_id")))
            .withColumn("micros", F.unix_micros("captured_at")))
    within = Window.partitionBy("url", "span").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (keys.groupBy("url", "span").agg(F.max("response").alias("last"))
               .select("url", "span", F.max("last").over(before).alias("carried")))
    source = F.coalesce("near", "carried")
    sources = (keys.withColumn("near", F.max("response").over(within)).where("type = 'revisit'")
               .join(carried, ["url", "span"])
               .select("record_id", "url", "captured_at", source["record_id"].alias("source_id"),
                       source["captured_at"].alias("source_at"))
               .where("source_id is not null"))
    responses = (parsed.where("type = 'response'")
                 .groupBy(F.col("record_id").alias("source_id"), "url", F.col("captured_at").alias("source_at"))
                 .agg(F.max(F.struct("headers", "body")).alias("full"))
                 .select("source_id", "url", "source_at", header_map(F.col("full.headers")).alias("full_headers"),
                         F.col("full.body").alias("full_body")))
    parsed = parsed.withColumn("headers", header_map(F.col("headers")))
    revisits = (parsed.where("type = 'revisit'").drop("body", "type")
                .join(sources, ["record_id", "url", "captured_at"], "left")
                .join(responses, ["source_id", "url", "source_at"], "left").withColumn("state", _state()))
    resolved = F.col("state") == "resolved"
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("full_headers", lambda name, _: ~F.map_contains_key(updates, name))
    columns = ("record_id", "url", "captured_at", "state", "source_id", "headers", "body")
    full = parsed.where("type = 'response'").withColumn("state", F.lit("full")).withColumn("source_id", F.col("record_id"))
    return full.select(*columns).unionByName(
        revisits.withColumn("headers", F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")))
        .withColumn("body", F.when(resolved, F.col("full_body"))).select(*columns))


def _state() -> Column:
    def both(name: str) -> tuple[Column, Column]:
        values = [F.regexp_replace(F.col(x)[name], r"^W/", "") for x in ("headers", "full_headers")]
        return values[0] == values[1], values[0] != values[1]

    (same_tag, other_tag), (same_time, other_time) = both("etag"), both("last-modified")
    return (F.when(F.col("source_id").isNull(), "unmatched").when(same_tag, "resolved").when(other_tag, "changed")
            .when(same_time, "resolved").when(other_time, "changed").otherwise("unverified"))
