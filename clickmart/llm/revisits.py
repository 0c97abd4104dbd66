"""Resolution of not-modified revisits in web captures.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each revisit is given the latest earlier full response of the same canonical
URL, provided that their validators agree, and the headers that a 304 answer
may update are merged into the stored ones.

The as-of lookup runs within slots of time, and one summary row per URL and
slot carries the latest response on, so a URL with very many captures is
spread over many tasks. Bodies stay out of the lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.common import free_name

# Headers that describe one message or its body; a 304 answer never updates them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment and final slash.

    The host is in lower case and the query's parts are sorted.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers updated by those of a 304 answer, where that is permitted."""
    fresh = F.map_filter(F.coalesce(fresh, F.create_map().cast("map<string,string>")),
                         lambda name, _: ~F.lower(name).isin(FIXED_HEADERS))
    names = F.transform(F.map_keys(fresh), F.lower)
    kept = F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")),
                        lambda name, _: ~F.array_contains(names, F.lower(name)))
    return F.map_concat(kept, fresh)


def validators_agree(fresh: Column, stored: Column) -> Column:
    """Whether a revisit's validators allow a response: entity tags, else dates.

    Tags are compared weakly. A revisit without a comparable validator fits.
    """
    bare = lambda tag: F.regexp_replace(tag, "^W/", "")
    return F.coalesce(bare(fresh["etag"]) == bare(stored["etag"]),
                      fresh["last_modified"] == stored["last_modified"], F.lit(True))


def resolve_revisits(records: DataFrame, carry: list[str] | None = None, slot_seconds: int = 86_400) -> DataFrame:
    """One row for each revisit record, with the response it stands for.

    ``records`` has record_id, url, captured_at, kind ("response" or
    "revisit"), etag, last_modified and headers (a map); other columns are
    ignored, save those named in ``carry``, which come from the response.
    Returns record_id, canonical_url, captured_at, outcome, response_id,
    headers and the carried columns. ``outcome`` is "resolved", "changed" (the
    latest earlier response has other validators) or "missing" (there is
    none); only resolved rows have a response. Responses of the same time as
    a revisit aren't earlier. Of several responses at one time, the largest
    record_id counts. Revisits with a null url or time are missing. Rows that
    repeat a record_id are copies of one record; rows without one are left out.
    """
    carry = carry or []
    stored = F.struct("captured_at", "record_id", "etag", "last_modified")
    light = records.filter(F.col("kind").isin("response", "revisit")).select(
        "record_id", "captured_at", "kind", "etag", "last_modified",
        canonical_url(F.col("url")).alias("canonical_url"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("micros"),
        F.when((F.col("kind") == "response") & F.col("captured_at").isNotNull(), stored).alias("stored"),
    ).withColumn("slot", F.floor(F.col("micros") / (slot_seconds * 1_000_000)))
    known = F.col("canonical_url").isNotNull() & F.col("micros").isNotNull()
    inside = Window.partitionBy("canonical_url", "slot").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("canonical_url").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (light.filter(known).groupBy("canonical_url", "slot").agg(F.max("stored").alias("latest"))
              .withColumn("carried", F.max("latest").over(earlier)).drop("latest"))
    matched = (light.filter(known).withColumn("near", F.max("stored").over(inside)).filter("kind = 'revisit'")
               .join(before, ["canonical_url", "slot"], "left")
               .withColumn("found", F.coalesce("near", "carried")).drop("near", "carried"))
    lost = light.filter(~known & (F.col("kind") == "revisit")).withColumn("found", F.lit(None).cast(
        matched.schema["found"].dataType))
    agree = validators_agree(F.struct("etag", "last_modified"), F.col("found"))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    resolved = matched.unionByName(lost).select(
        "record_id", "canonical_url", "captured_at", outcome.alias("outcome"),
        F.when(outcome == "resolved", F.col("found.record_id")).alias("response_id")).dropDuplicates(["record_id"])

    fresh = records.filter("kind = 'revisit'").select("record_id", F.col("headers").alias("fresh")).dropDuplicates(["record_id"])
    answer = free_name(records, "answer")
    responses = records.filter("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.struct("headers", *carry).alias(answer)).dropDuplicates(["response_id"])
    return (resolved.join(fresh, "record_id").join(responses, "response_id", "left").select(
        "record_id", "canonical_url", "captured_at", "outcome", "response_id",
        F.when(F.col("response_id").isNotNull(), merged_headers(F.col(f"{answer}.headers"), F.col("fresh")))
        .otherwise(F.col("fresh")).alias("headers"),
        *(F.col(f"{answer}.{name}").alias(name) for name in carry)))
