"""Restore pages that a crawler did not store again because the server returned "not modified".

An as-of join matches each such revisit to the latest full response for the same canonical URL.
If their validators agree, the revisit gets that response's payload and headers, with the headers
updated as an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    unix_micros,
    when,
)

from auditloom.llm.frames import Workspace, keep, let
from auditloom.llm.warc import canonicalize_url, get_header_value
from auditloom.operators.joins import skew_join

# A revisit must not update hop-by-hop headers or headers that describe the stored payload.
_HOP_BY_HOP = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
)
_MICROSECONDS_PER_PERIOD = 3_600_000_000


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`warc.parse_records`.

    A full response has status 200 and is not truncated. It must be strictly earlier than the
    revisit; timestamp ties are broken by the highest record id. The ``outcome`` is one of:

    - ``resolved``: the payload digest and ETag match where both records have them, with
      Last-Modified as the fallback. A stored weak ETag cannot validate a strong one.
    - ``unvalidated``: the records have no validator in common. The page is restored anyway.
    - ``conflict``: a validator differs, so the referenced response is not in the archive.
    - ``no_original``: there is no earlier full response, or the URL or timestamp is null or invalid.

    The first two outcomes include the ``status``, ``headers`` and ``payload`` of the restored page,
    which may be empty or very large; otherwise these columns are null. Duplicate revisits are each
    resolved, while duplicate responses count once. Record ids may be null. Extra columns are
    ignored, and empty input produces empty output. Payloads are shuffled once, and the input may
    be arbitrarily skewed by URL.
    """
    record_type = col("record_type")
    has_full_payload = (
        ~coalesce("is_truncated", lit(False)) & col("payload").isNotNull()
    )
    is_full_response = (
        (record_type == "response") & (col("status") == 200) & has_full_payload
    )
    not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    relevant_df = captures_df.filter(
        is_full_response | (record_type == "revisit") & not_modified
    ).select(
        (record_type == "revisit").alias("is_revisit"),
        monotonically_increasing_id().alias("serial"),
        canonicalize_url(col("url")).alias("canonical_url"),
        coalesce("headers", array()).alias("headers"),
        *("record_id", "url", "fetched_at", "payload_digest", "status", "payload"),
    )
    relevant_df = keep(relevant_df)
    with Workspace(captures_df.sparkSession) as workspace:
        originals_df = keep(_find_latest_prior_responses(relevant_df, workspace))

    revisits_df = relevant_df.filter("is_revisit").drop("serial", "status", "payload")
    matched_df = skew_join(
        revisits_df, originals_df, ["canonical_url", "fetched_at"], "left"
    )
    stored = struct(
        "record_id", "fetched_at", "payload_digest", "status", "headers", "payload"
    )
    responses_df = relevant_df.filter(~col("is_revisit")).select(
        "serial", stored.alias("stored")
    )
    joined_df = skew_join(matched_df, responses_df, ["serial"], "left").withColumn(
        "outcome", _revisit_outcome()
    )

    is_restored = col("outcome").isin("resolved", "unvalidated")
    return joined_df.select(
        *("record_id", "url", "canonical_url", "fetched_at", "outcome"),
        col("stored.record_id").alias("original_id"),
        col("stored.fetched_at").alias("original_fetched_at"),
        when(is_restored, col("stored.status")).alias("status"),
        when(is_restored, _merge_headers(col("stored.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_restored, col("stored.payload")).alias("payload"),
    )


def _find_latest_prior_responses(
    captures_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``serial`` of the latest prior response for each revisit URL and timestamp.

    Captures are aggregated to one row per URL and timestamp. One window runs within each period,
    and a second forward-fills the latest response across periods, so no single task receives all
    captures of a URL.
    """
    response = when(~col("is_revisit"), struct("fetched_at", "record_id", "serial"))
    timestamps_df = workspace.table(
        captures_df.dropna(subset=["canonical_url", "fetched_at"])
        .groupBy("canonical_url", "fetched_at")
        .agg(F.max(response).alias("response"), F.max("is_revisit").alias("is_revisit"))
        .withColumn(
            "period", floor(unix_micros("fetched_at") / _MICROSECONDS_PER_PERIOD)
        )
    )

    def get_prior_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    period_keys = ["canonical_url", "period"]
    periods_df = timestamps_df.groupBy(*period_keys).agg(
        F.max("response").alias("response")
    )
    forward_filled_df = periods_df.select(
        *period_keys, get_prior_response("period", "canonical_url").alias("carried")
    )
    latest_serial = coalesce(get_prior_response("fetched_at", *period_keys), "carried")[
        "serial"
    ]
    matched_df = timestamps_df.join(forward_filled_df, period_keys).withColumn(
        "serial", latest_serial
    )
    return matched_df.filter("is_revisit").select(
        "canonical_url", "fetched_at", "serial"
    )


def _revisit_outcome() -> Column:
    def get_header_pair(name: str) -> tuple[Column, Column]:
        return get_header_value(col("headers"), name), get_header_value(
            col("stored.headers"), name
        )

    def get_algorithm(digest: Column) -> Column:
        return substring_index(digest, ":", 1)

    (etag, stored_etag), (date, stored_date) = get_header_pair("etag"), get_header_pair(
        "last-modified"
    )
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    digest = lower("payload_digest")
    stored_digest = lower("stored.payload_digest")
    digest_matches = when(
        get_algorithm(digest) == get_algorithm(stored_digest), digest == stored_digest
    )
    validators_match = coalesce(
        least(digest_matches, etag_matches), date == stored_date
    )
    outcome = let(
        validators_match,
        lambda is_match: when(is_match, "resolved").when(~is_match, "conflict"),
    )
    return coalesce(when(isnull("stored"), "no_original"), outcome, lit("unvalidated"))


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's headers into the stored ones, except hop-by-hop and payload headers."""
    connection_values = F.filter(
        revisit_headers, lambda header: header["name"] == "connection"
    )["value"]
    connection_options = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    excluded = concat(lit([*_HOP_BY_HOP, *_PAYLOAD_HEADERS]), connection_options)

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names, lambda n: F.filter(headers, lambda h: ~array_contains(n, h["name"]))
        )

    return let(
        drop_headers(revisit_headers, excluded),
        lambda new: concat(drop_headers(stored_headers, new["name"]), new),
    )
