"""Resolve WARC revisit records for "304 Not Modified" responses.

These records have no body, so a recrawl looks mostly empty until each is matched to its original
response: the latest earlier full response for the same canonical URL, provided that their
validators match. Headers are then merged following HTTP caching rules (RFC 9111, 3.2 and 4.3.4).

The as-of join runs over narrow rows, in slices of each URL's history, and payloads are attached by
a salted join afterwards. This handles skew by spreading a heavily crawled URL across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from vanehouse.llm.columns import let
from vanehouse.operators.joins import salted_join
from vanehouse.operators.series import WindowFunction, OrderedSeries
from vanehouse.session import written

# Headers that apply to a single connection and are never part of a stored response.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
# Headers that describe the stored payload, which a response without a body cannot update.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"


def canonical_url(uri: Column) -> Column:
    """Return the canonical form of ``uri``, or null if it is not an absolute URL.

    Lowercase the scheme and host; drop credentials, default ports, the fragment and tracking
    parameters; sort the remaining parameters; and replace an empty path with ``/``. Different
    schemes, subdomains and paths stay distinct, since validators apply to a single resource.
    """

    def build_url(parts: Column) -> Column:
        origin = lower(concat(parts[0], lit("://"), parts[1]))
        origin = regexp_replace(origin, r"^(?:(http:.*):80|(https:.*):443)$", "$1$2")
        parameters = F.filter(
            split(parts[3], "&"),
            lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
        )
        query = nullif(array_join(sort_array(parameters), "&"), lit(""))
        path = when(parts[2] == "", "/").otherwise(parts[2])
        return when(parts[0] != "", concat_ws("?", concat(origin, path), query))

    trimmed = btrim(uri, lit("<> \t"))
    return let(
        array(
            *(regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3, 4))
        ),
        build_url,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the ``parse_warc`` output, with its outcome.

    - ``resolved``: the ETags match or, if either side lacks one, the Last-Modified dates match.
    - ``unvalidated``: no validator is present on both sides.
    - ``mismatch``: the validators differ, so the revalidated version was never captured.
    - ``no_original``: no strictly earlier full response exists, or the URL or timestamp is invalid.

    The first two have the original ``payload`` and the merged ``headers``; the others have nulls.
    A full response has status 200 and is neither truncated nor corrupt. Timestamp ties go to the
    greatest ``record_id``. Responses are deduplicated; duplicate revisits are preserved. Null
    headers are treated as empty, extra columns are ignored, and empty input returns no rows.
    """
    is_full = expr("record_type = 'response' AND status = 200 AND truncated IS NULL")
    is_not_modified = col("profile").endswith("server-not-modified") | (
        col("status") == 304
    )
    is_revisit = (col("record_type") == "revisit") & is_not_modified
    captures = records.where(col("error").isNull() & (is_full | is_revisit)).select(
        canonical_url(col("target_uri")).alias("url"),
        is_full.alias("is_full"),
        xxhash64("record_id", "fetched_at", "headers", "payload").alias("capture"),
        coalesce("headers", array()).alias("headers"),
        *("record_id", "target_uri", "fetched_at", "payload"),
    )
    revisit_headers = when(~col("is_full"), col("headers"))
    history = written(captures.drop("payload").withColumn("headers", revisit_headers))

    original = struct("record_id", "fetched_at", "headers", "payload").alias("original")
    originals = captures.where("is_full").select(
        "url", col("capture").alias("latest"), original
    )
    if (
        not history.where("is_full")
        .groupBy("capture")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        originals = originals.dropDuplicates(["url", "latest"])
    joined = salted_join(
        _with_latest_capture(history), originals, ["url", "latest"], ["capture"], "left"
    )

    new_headers = col("headers")
    old_headers = col("original.headers")
    is_usable = col("outcome").isin("resolved", "unvalidated")
    return joined.withColumn(
        "outcome", _classify_revisit(new_headers, old_headers)
    ).select(
        *("record_id", "target_uri", "url", "fetched_at", "outcome"),
        col("original.record_id").alias("original_id"),
        col("original.fetched_at").alias("original_fetched_at"),
        when(is_usable, _merge_headers(new_headers, old_headers)).alias("headers"),
        when(is_usable, col("original.payload")).alias("payload"),
    )


def _with_latest_capture(history: DataFrame) -> DataFrame:
    """Return each revisit with the ``latest`` strictly earlier full capture of its URL."""
    is_candidate = (
        col("is_full") & col("url").isNotNull() & col("fetched_at").isNotNull()
    )
    candidate = when(is_candidate, col("capture"))
    start = Window.unboundedPreceding
    latest = WindowFunction(
        lambda row_window: F.last(candidate, ignorenulls=True).over(
            row_window.rowsBetween(start, 0)
        ),
        lambda sort_key: max_by(candidate, when(is_candidate, sort_key)),
        lambda last, slice_window: F.last(last, ignorenulls=True).over(
            slice_window.rowsBetween(start, -1)
        ),
        coalesce,
    )
    series = OrderedSeries(
        history, ["url"], ["fetched_at", "is_full", "record_id", "capture"]
    )
    # Materialize before filtering to prevent predicate pushdown into the slicing step.
    return written(series.annotate(history, latest=latest)).where(~col("is_full"))


def _get_header(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _classify_revisit(new_headers: Column, old_headers: Column) -> Column:
    """Classify a revisit. A strong ETag validates only the same strong ETag; a weak one, either form."""
    new_etag = _get_header(new_headers, "etag")
    old_etag = _get_header(old_headers, "etag")
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    dates_match = _get_header(new_headers, "last-modified") == _get_header(
        old_headers, "last-modified"
    )
    validators_match = coalesce(etags_match, dates_match)
    return (
        when(old_headers.isNull(), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "mismatch")
        .otherwise("unvalidated")
    )


def _merge_headers(new_headers: Column, old_headers: Column) -> Column:
    """Upsert the revisit's eligible headers, replacing all original headers with the same name."""

    def drop_headers(headers: Column, names: Column) -> Column:
        def filter_by_name(excluded: Column) -> Column:
            return F.filter(
                headers, lambda header: ~array_contains(excluded, header["name"])
            )

        return let(names, filter_by_name)

    def filter_cacheable(headers: Column, *extra_excluded: str) -> Column:
        options = F.filter(headers, lambda header: header["name"] == "connection")[
            "value"
        ]
        option_names = split(lower(array_join(options, ",")), r"\s*,\s*")
        return drop_headers(
            headers, concat(option_names, lit([*HOP_BY_HOP_HEADERS, *extra_excluded]))
        )

    return let(
        filter_cacheable(new_headers, *PAYLOAD_HEADERS),
        lambda updates: concat(
            drop_headers(filter_cacheable(old_headers), updates["name"]), updates
        ),
    )
