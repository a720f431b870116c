"""Read and write CSV files with headers so that strings round-trip exactly.

There is no schema inference or trimming: ``007`` and ``NA`` remain strings, and padding, quotes and
line breaks are preserved. An empty field is null and a quoted empty field is the empty string.

A path is a file or a folder of files with the same header. External input is read through
``csv_records``, which rejects malformed files and splits large ones across tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import get, lit
from pyspark.sql.types import StringType, StructField, StructType

from bintally.functions.csv import unquote_field
from bintally.functions.numbers import QUANTITY_TYPE, parse_quantity
from bintally.functions.times import parse_date
from bintally.sources.csv_records import read_records
from bintally.sources.layouts import AUDIT_EXPORT, CsvLayout
from bintally.workspace.locations import Location

_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# A null sentinel that appears in no file stops the reader from parsing quoted empty fields as null.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}


def csv_writer(rows: DataFrame, layout: CsvLayout | None = None) -> DataFrameWriter:
    """Return a CSV writer that uses the layout's headers. Other columns keep their names."""
    return (
        rows.toDF(*_resolve_headers(rows, layout))
        .write.format("csv")
        .options(**_WRITE_OPTIONS)
    )


def write_csv(
    rows: DataFrame,
    folder: Location,
    layout: CsvLayout,
    validate: Callable[[Location, DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the layout's file in ``folder`` and return the rows read back from it.

    An empty DataFrame produces a header-only file. ``validate`` is called with the staged location
    and its rows before anything is overwritten, and may raise to abort the write.
    """

    def read_back(location: Location) -> DataFrame:
        string_fields = [
            StructField(f"_c{index}", StringType()) for index in range(len(rows.schema))
        ]
        raw_df = folder.spark.read.options(**_READ_OPTIONS).csv(
            location.path, StructType(string_fields)
        )
        return raw_df.select(
            *(
                raw_df[index]
                .try_cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for index, field in enumerate(rows.schema)
            )
        )

    validate_staged = validate and (lambda staged: validate(staged, read_back(staged)))
    return read_back(
        folder.put(layout.file_name, csv_writer(rows, layout), validate_staged)
    )


def scan_csv(
    source: Location,
    layout: CsvLayout,
    line_numbers: bool = False,
    verbatim: bool = False,
) -> DataFrame:
    """Read CSV by header name, in any column order. For duplicate headers, the first is used.

    Unparseable numbers and dates become null, as do missing optional columns. Columns not in the
    layout pass through as strings; an empty or conflicting name is suffixed with the column's
    position, as in ``Site (8)``. ``line_numbers`` adds ``line_no``, a zero-based record index
    across the files in name order. ``verbatim`` keeps all values as strings and does not add
    missing columns.

    Raises:
        FeedError: The file or a required column is missing, or a record is malformed.
    """
    headers, records, _ = read_records(source, layout.required_headers)
    values = [unquote_field(get("fields", index)) for index in range(len(headers))]

    unmatched_headers = {header: name for name, header in layout.headers.items()}
    used_names = {"", "line_no", *layout.headers}
    columns = []
    used_headers = {header.lower() for header in unmatched_headers}
    for index, header in enumerate(headers):
        if name := unmatched_headers.pop(header, None):
            spark_type = "string" if verbatim else layout.types.get(name, "string")
            columns.append(_parse_column(values[index], spark_type).alias(name))
            continue
        suffixed_header = f"{header} ({index + 1})"
        header = suffixed_header if header.lower() in used_headers else header
        name = suffixed_header if header.lower() in used_names else header
        columns.append(values[index].alias(name, metadata={"header": header}))
        used_headers.add(header.lower())
        used_names.add(name.lower())
    for name in () if verbatim else unmatched_headers.values():
        columns.append(lit(None).cast(layout.types.get(name, "string")).alias(name))
    return (
        records.select(*columns, "line_no") if line_numbers else records.select(columns)
    )


def scan_audit_export(source: Location) -> DataFrame:
    """Read the audit export as strings, adding ``line_no`` to choose each count's timestamp."""
    lines = scan_csv(source, AUDIT_EXPORT, line_numbers=True)
    return lines.select("line_no", *AUDIT_EXPORT.headers)


def write_audit_export(lines: DataFrame, folder: Location) -> DataFrame:
    """Write audit lines in their original order, so reading them back yields the same counts."""
    return write_csv(
        lines.orderBy("line_no").select(*AUDIT_EXPORT.headers), folder, AUDIT_EXPORT
    )


def _resolve_headers(rows: DataFrame, layout: CsvLayout | None) -> list[str]:
    layout_headers = layout.headers if layout else {}
    return [
        layout_headers.get(f.name, f.metadata.get("header", f.name))
        for f in rows.schema
    ]


def _parse_column(text: Column, spark_type: str) -> Column:
    parsers = {QUANTITY_TYPE: parse_quantity, "date": parse_date}
    return (
        parsers[spark_type](text)
        if spark_type in parsers
        else text.try_cast(spark_type)
    )
