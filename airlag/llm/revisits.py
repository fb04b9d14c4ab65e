"""Restore pages that a crawler stored only as "304 Not Modified" revisit records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.operators.running_totals import add_running_max
from airlag.sources.scratch import materialize

# A 304 may not update connection-specific headers or those of the stored body (RFC 9111, 3.2).
_NON_UPDATABLE_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL: lowercase the scheme and host, ensure a path, and sort query parameters.

    The fragment, a default port, tracking parameters and enclosing angle brackets are dropped.
    """
    stripped_url = F.regexp_replace(url, r"^[\s<]+|[\s>]+$|#.*", "")
    base_url = F.substring_index(stripped_url, "?", 1)
    origin = F.substring_index(base_url, "/", 3)
    canonical_origin = F.regexp_replace(
        F.lower(origin), r"^(http:.*):80$|^(https:.*):443$", "$1$2"
    )
    path = F.substr(base_url, F.length(origin) + 2)
    parameters = F.filter(
        F.split(F.substr(stripped_url, F.length(base_url) + 2), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        stripped_url != "",
        F.concat_ws("?", F.concat(canonical_origin, F.lit("/"), path), query),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Restore each not-modified revisit's body from the latest earlier full response for its URL.

    `records` is the output of `split_records`. A full response has status 200 and is not truncated.
    Returns `record_id`, canonical `url`, `captured_at`, `outcome`, `original_id`, and for resolved
    revisits the original's `payload` and its `http_headers` updated with the revisit's. The
    outcome is "resolved", "no_original", "mismatch" if a validator differs from the original's, or
    "unverified" if the two have no validator in common.

    A revisit without a parseable URL or date has no original. The response must be strictly earlier
    than the revisit; ties between responses go to the greatest record id. Identical records are
    deduplicated. Bodies may be empty or large, input without revisits gives an empty result, and
    other columns are ignored. Captures of a single URL are sorted across multiple tasks, without
    their payloads.
    """
    warc_headers = F.col("warc_headers")
    is_full_response = (warc_headers["warc-type"] == "response") & (
        F.col("status") == 200
    )
    is_full_response &= warc_headers["warc-truncated"].isNull()
    is_not_modified = warc_headers["warc-profile"].contains("server-not-modified") | (
        F.col("status") == 304
    )
    is_revisit = (warc_headers["warc-type"] == "revisit") & is_not_modified
    http_headers = F.coalesce("http_headers", F.create_map().cast("map<string,string>"))
    record_key = F.xxhash64(
        F.map_entries(warc_headers), F.map_entries(http_headers), "payload"
    ).alias("key")
    headers = F.struct(warc_headers.alias("warc"), http_headers.alias("http"))

    captures = records.filter(is_full_response | is_revisit).select(
        record_key,
        warc_headers["warc-record-id"].alias("record_id"),
        canonical_url(warc_headers["warc-target-uri"]).alias("url"),
        warc_headers["warc-date"].try_cast("timestamp_ltz").alias("captured_at"),
        F.when(is_revisit, headers).alias("revisit"),
    )
    revisits = materialize(
        _with_latest_response(captures.dropDuplicates(["key"])), release_shuffles=True
    )
    originals = (
        records.filter(is_full_response)
        .select(record_key.alias("original_key"), headers.alias("original"), "payload")
        .join(revisits.select("original_key").distinct(), "original_key", "left_semi")
        .dropDuplicates(["original_key"])
    )
    joined = revisits.join(
        materialize(originals, release_shuffles=True), "original_key", "left"
    )

    revisit = F.col("revisit")
    original = F.col("original")
    joined = joined.withColumn("valid", _validators_match(revisit, original))
    outcome = (
        F.when(original.isNull(), "no_original")
        .when(F.col("valid"), "resolved")
        .when(~F.col("valid"), "mismatch")
        .otherwise("unverified")
    )
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        outcome.alias("outcome"),
        original["warc"]["warc-record-id"].alias("original_id"),
        F.when(F.col("valid"), _merge_headers(original["http"], revisit["http"])).alias(
            "http_headers"
        ),
        F.when(F.col("valid"), F.col("payload")).alias("payload"),
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join revisits to responses via a running maximum. Revisits sort first on time ties."""
    has_url_and_timestamp = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(
        has_url_and_timestamp & F.isnull("revisit"),
        F.struct("captured_at", "record_id", "key"),
    )
    timeline = captures.withColumn("response", response)
    joined = add_running_max(
        timeline, ["url"], ["captured_at", "response", "key"], "response"
    )
    return joined.filter(F.isnotnull("revisit")).selectExpr(
        "record_id",
        "url",
        "captured_at",
        "revisit",
        "response_before.key AS original_key",
    )


def _validators_match(revisit: Column, original: Column) -> Column:
    """Return whether all validators present in both records match, or null if they share none.

    ETags use weak comparison. Last-Modified is ignored when both records have an ETag.
    """

    def get_etag(record: Column) -> Column:
        etag = F.coalesce(record["http"]["etag"], record["warc"]["warc-etag"])
        return F.regexp_replace(etag, "^W/", "")

    def header_matches(section: str, name: str) -> Column:
        return revisit[section][name] == original[section][name]

    return F.least(
        F.coalesce(
            get_etag(revisit) == get_etag(original),
            header_matches("http", "last-modified"),
        ),
        header_matches("warc", "warc-payload-digest"),
        revisit["warc"]["warc-refers-to"] == original["warc"]["warc-record-id"],
    )


def _merge_headers(original_headers: Column, revisit_headers: Column) -> Column:
    hop_by_hop_headers = F.split(
        F.lower(F.coalesce(revisit_headers["connection"], F.lit(""))), r"\s*,\s*"
    )

    def is_updatable(name: Column) -> Column:
        return ~name.isin(*_NON_UPDATABLE_HEADERS) & ~F.array_contains(
            hop_by_hop_headers, name
        )

    merged = F.map_zip_with(
        original_headers,
        revisit_headers,
        lambda name, old, new: F.coalesce(F.when(is_updatable(name), new), old),
    )
    return F.map_filter(merged, lambda _, value: value.isNotNull())
