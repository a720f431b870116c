"""Parsing and validation of paginated JSON responses, with all-or-nothing loading per fetch.

A fetch is one paginated request. Its first page declares the page count, and it is complete when
all declared pages are present and parseable. Loading a partial fetch would silently drop bins or
movements. Duplicate pages are resolved by keeping the latest copy.

Response bodies are parsed without a shuffle. Fetches are then validated using one small metadata
row per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    from_json,
    get,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    some,
    when,
    xxhash64,
)

from bintally.functions.times import parse_instant
from bintally.operators.ordering import add_window_columns
from bintally.sources.endpoints import Endpoint
from bintally.workspace.scratch import eager_checkpoint, materialize_to_parquet

# The key of a fetch, and the columns that sort one endpoint's records in arrival order.
FETCH_KEY = ["fetch_id", "endpoint"]
FETCH_ORDER = ("fetch_id", "page_no", "position")
FETCH_ORDER_SCHEMA = "fetch_id bigint, page_no int, position int"

_PAGE_COLUMNS = [*FETCH_KEY, "page_no", "page_id", "fetched_at"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_initial_fetch_order(df: DataFrame) -> DataFrame:
    """Add null ``FETCH_ORDER`` columns so that pre-existing rows sort before fetched rows."""
    return df.withColumns(dict.fromkeys(FETCH_ORDER, lit(None)))


def _opened(pages: DataFrame, item_type: str) -> DataFrame:
    """Parse each body into ``items``, ``item_count`` and ``pages``, all null if it is malformed."""
    # The parser stops after the first value, so append a sentinel to detect trailing text.
    # The sentinel is the hash of the body, so the body cannot contain it.
    sentinel = xxhash64("body")
    wrapped_body = concat(
        lit('{"parts":['), "body", format_string(',{"end_mark":%d}]}', sentinel)
    )
    part_schema = f"struct<items array<{item_type}>, pages variant, end_mark bigint>"
    parsed = from_json(
        wrapped_body, f"parts array<{part_schema}>, fault string", _STRICT_JSON_OPTIONS
    )
    page = get("json.parts", 0)
    trailer = get("json.parts", 1)
    is_valid = (
        isnull("json.fault")
        & (trailer["end_mark"] == sentinel)
        & page["items"].isNotNull()
    )
    has_page_count = schema_of_variant(page["pages"]) == "BIGINT"
    return pages.withColumn("json", parsed).select(
        *_PAGE_COLUMNS,
        when(is_valid, page["items"]).alias("items"),
        when(is_valid, array_size(page["items"])).alias("item_count"),
        when(is_valid & has_page_count, page["pages"].try_cast("int")).alias("pages"),
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Extract the per-page metadata needed to validate a fetch from any endpoint."""
    return _opened(pages, "string").drop("items").withColumn("bad_time", lit(False))


def get_latest_pages(page_metadata: DataFrame) -> DataFrame:
    """Deduplicate page metadata, keeping each page's latest copy and counting its ``copies``."""
    return page_metadata.groupBy(*FETCH_KEY, "page_no").agg(
        F.max("page_id").alias("page_id"),
        *(
            max_by(name, "page_id").alias(name)
            for name in ("item_count", "pages", "bad_time")
        ),
        count("*").alias("copies"),
        F.max("fetched_at").alias("fetched_at"),
    )


def _last_required_page() -> Column:
    return greatest("pages_declared", lit(1))


def _is_required_page() -> Column:
    return col("page_no").between(1, _last_required_page())


def validate_fetches(latest_pages: DataFrame) -> DataFrame:
    """Aggregate deduplicated pages into one row per fetch with a ``complete`` flag.

    ``reason`` is the rejection reason, or null if the fetch can be loaded.
    """
    first_pages = latest_pages.filter(col("page_no") == 1)
    declared_counts = first_pages.select(
        *FETCH_KEY, col("pages").alias("pages_declared")
    )
    is_required = _is_required_page()
    fetches = (
        latest_pages.join(declared_counts, FETCH_KEY, "left")
        .groupBy(*FETCH_KEY, "pages_declared")
        .agg(
            (_last_required_page() - count_if(is_required))
            .cast("int")
            .alias("pages_missing"),
            count_if(is_required & isnull("item_count")).cast("int").alias("pages_bad"),
            count_if(is_required & (col("copies") > 1)).alias("pages_repeated"),
            some(is_required & col("bad_time")).alias("bad_time"),
            F.sum(when(is_required, col("item_count"))).alias("record_count"),
            F.sum("copies").alias("rows_received"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    incomplete_reason = (
        when(col("pages_bad") > 0, "bad_page")
        .when(col("pages_missing") > 0, "missing_page")
        .when(isnull("pages_declared"), "no_page_count")
    )
    return fetches.withColumns(
        {
            "complete": incomplete_reason.isNull(),
            "record_count": when(incomplete_reason.isNull(), col("record_count")),
            "reason": coalesce(
                incomplete_reason, when(col("bad_time"), "unreadable_time")
            ),
        }
    ).drop("bad_time")


def _parse_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode pages into one typed row per record, including the page metadata.

    A page with no records produces one row with a null ``position``.
    """
    column_exprs = {name: col("record")[key] for name, key in endpoint.columns.items()}
    bad_time = lit(False)
    if endpoint.time:
        raw_time = column_exprs[endpoint.time]
        column_exprs[endpoint.time] = parse_instant(
            raw_time, pattern=endpoint.time_format
        )
        if endpoint.strict_time:
            bad_time = raw_time.isNotNull() & column_exprs[endpoint.time].isNull()
    for name in endpoint.flags:
        flag = column_exprs[name]
        column_exprs[name] = when(is_variant_null(flag), False).otherwise(
            flag.try_cast("boolean")
        )
    return (
        _opened(pages, f"struct<{endpoint.record_schema}>")
        .select("*", posexplode_outer("items").alias("position", "record"))
        .withColumns({**column_exprs, "bad_time": bad_time})
        .drop("items", "record")
    )


class ParsedPages:
    """Parses one endpoint's pages once into a scratch table and validates each fetch.

    ``verdicts`` holds the validation results. A value that does not match its declared type
    invalidates its page.
    """

    def __init__(self, pages: DataFrame, endpoint: Endpoint) -> None:
        self.endpoint = endpoint
        endpoint_pages = pages.filter(col("endpoint") == endpoint.name)
        self.parsed = materialize_to_parquet(
            _parse_records(endpoint_pages, endpoint), dense=True
        )
        page_metadata = self.parsed.groupBy(*_PAGE_COLUMNS, "item_count", "pages").agg(
            some("bad_time").alias("bad_time")
        )
        self._standing = eager_checkpoint(get_latest_pages(page_metadata))
        self.verdicts = eager_checkpoint(validate_fetches(self._standing))

    def rejected_fetches(self) -> DataFrame:
        """Return the fetches that failed validation, with the ``reason``."""
        return self.verdicts.filter(isnotnull("reason")).select(*FETCH_KEY, "reason")

    def records(self) -> DataFrame:
        """Return the records of accepted fetches, with ``FETCH_ORDER`` and ``fetched_at``."""
        records = self._records_of(self._accepted_pages().select("page_id"))
        return records.select(*FETCH_ORDER, "fetched_at", *self.endpoint.columns)

    def numbered_records(self) -> DataFrame:
        """Return the accepted records with ``fetch_id`` and a 0-based ``seq`` within each fetch."""
        page_sizes = self._accepted_pages().select(
            "fetch_id", "page_no", "page_id", "item_count"
        )
        end_offsets = add_window_columns(
            page_sizes, ["fetch_id"], ["page_no"], totals={"end": col("item_count")}
        )
        start_offsets = end_offsets.select(
            "page_id", (col("end") - col("item_count")).alias("start")
        )
        seq = (col("start") + col("position")).alias("seq")
        return self._records_of(start_offsets).select(
            "fetch_id", seq, *self.endpoint.columns
        )

    def _accepted_pages(self) -> DataFrame:
        accepted = self.verdicts.filter(isnull("reason")).select(
            "fetch_id", "pages_declared"
        )
        return self._standing.join(accepted, "fetch_id").filter(_is_required_page())

    def _records_of(self, pages: DataFrame) -> DataFrame:
        return self.parsed.filter(isnotnull("position")).join(pages, "page_id")
