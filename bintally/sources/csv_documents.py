"""Parse CSV exports that were downloaded into a table, one whole document per row.

Each document has its own header and column order, and may be truncated or not be CSV at all, so
Spark's CSV reader cannot be used. Documents are parsed with regular expressions within their
partition, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    try_element_at,
    when,
)

from bintally.functions.csv import FIELD_PATTERN, QUOTED_CONTENT_PATTERN, split_fields
from bintally.functions.numbers import parse_quantity
from bintally.functions.text import strip_whitespace
from bintally.functions.times import parse_instant
from bintally.sources.layouts import AUDIT_EXPORT, INVENTORY, CsvLayout

# Export kinds provided by the warehouse system.
AUDIT_KIND = "Audit"
INVENTORY_KIND = "Container Inventory"

_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    pattern = rf'(?s)\A"({QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Add the parsed ``records`` and ``header``, and the validation result ``verdict``."""
    records = col("records")
    header = col("header")
    required_headers = when(
        col("export_kind") == AUDIT_KIND, lit(AUDIT_EXPORT.required_headers)
    ).otherwise(lit(INVENTORY.required_headers))
    max_field_count = array_max(
        transform(records, lambda record: array_size(split_fields(record)))
    )
    verdict = (
        when(header.isNull(), "empty")
        .when(
            try_element_at(records, lit(-1)).rlike(_UNCLOSED_QUOTE_PATTERN),
            "open_quote",
        )
        .when(array_size(array_except(required_headers, header)) > 0, "missing_column")
        .when(max_field_count > array_size(header), "long_record")
        .otherwise("ok")
    )
    raw_records = regexp_extract_all("body", lit(_RECORD_PATTERN), 1)
    return (
        documents.withColumn("records", array_remove(raw_records, ""))
        .withColumn("header", transform(split_fields(get(records, 0)), _unquote_field))
        .withColumn("verdict", verdict)
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each document's ``verdict`` and, for valid documents, its ``record_count``.

    The verdict is the first check that fails: empty, open_quote (truncated download),
    missing_column or long_record (shifted fields). Otherwise it is ok. Records with fewer fields
    than the header are allowed.
    """
    record_count = when(col("verdict") == "ok", array_size("records") - 1).cast("long")
    return _parse_documents(documents).select(
        "document_id", "export_kind", "verdict", record_count.alias("record_count")
    )


def extract_document_records(
    documents: DataFrame, kind: str, layout: CsvLayout
) -> DataFrame:
    """Extract records from valid documents of one kind, as strings with the layout's column names.

    ``record_no`` starts at 1 in each document. For duplicate headers, the first column is used.
    """
    column_indexes = [
        (array_position("header", header) - 1).cast("int").alias(name)
        for name, header in layout.headers.items()
    ]
    # Avoid filtering on the verdict: predicate pushdown would repeat the split for every condition.
    valid_records = when(col("verdict") == "ok", col("records"))
    return (
        _parse_documents(documents.filter(col("export_kind") == kind))
        .select("document_id", "verdict", "records", *column_indexes)
        .select("*", posexplode(valid_records).alias("record_no", "record"))
        .filter(col("record_no") > 0)
        .withColumn("fields", split_fields(col("record")))
        .select(
            "document_id",
            col("record_no").cast("long"),
            *(
                _unquote_field(get("fields", col(name))).alias(name)
                for name in layout.headers
            ),
        )
    )


def stock_lines(documents: DataFrame, site: str) -> DataFrame:
    """Return typed lines from valid stock exports, with ``bad_quantity`` and ``at_site`` flags."""
    quantity = parse_quantity("quantity")
    return extract_document_records(documents, INVENTORY_KIND, INVENTORY).select(
        "document_id",
        "record_no",
        "site",
        "bin",
        quantity.alias("quantity"),
        (isnotnull("quantity") & quantity.isNull()).alias("bad_quantity"),
        strip_whitespace("site").eqNullSafe(site).alias("at_site"),
    )


def audit_records(documents: DataFrame) -> DataFrame:
    """Extract all 17 columns from valid audit exports."""
    return extract_document_records(documents, AUDIT_KIND, AUDIT_EXPORT)


def aggregate_counts_per_document(records: DataFrame) -> DataFrame:
    """Aggregate audit records by document, audit and bin, using the first record's timestamp."""
    return records.groupBy("document_id", "audit_name", "bin").agg(
        count("*").alias("line_count"),
        F.min("record_no").alias("first_record_no"),
        min_by(parse_instant(col("ts_raw")), "record_no").alias("count_ts"),
    )
