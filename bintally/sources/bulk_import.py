"""CSV files for the warehouse system's bulk import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, get, lit

from bintally.functions.csv import unquote_field
from bintally.functions.numbers import truncate_to_count
from bintally.functions.text import empty_as_null
from bintally.sources.csv_files import csv_writer
from bintally.sources.csv_records import read_records
from bintally.workspace.locations import Location

# Maximum rows per file accepted by the bulk import, by import kind.
ROW_LIMITS = {
    "Items": 2_000_000,
    "Containers": 1_000_000,
    "Inventory": 10_000,
    "Orders": 50_000,
}


def export_import_batches(df: DataFrame, kind: str, folder: Location) -> Location:
    """Write ``df`` to ``<folder>/<kind>`` as CSV files with headers, within the kind's row limit.

    Each task rolls over to a new file when it reaches the limit, so no shuffle is needed.
    """
    if kind not in ROW_LIMITS:
        raise ValueError(
            f"unknown import kind {kind!r}; known are {', '.join(ROW_LIMITS)}"
        )
    return folder.put(
        kind, csv_writer(df).option("maxRecordsPerFile", ROW_LIMITS[kind])
    )


def build_import_manifest(kind: str, folder: Location) -> DataFrame:
    """One row of control totals, taken from the written files of a kind that has a ``bin``."""
    headers, records, files = read_records(folder / kind, ["bin"])
    rows_per_file = records.groupBy("file_no").count()
    bins = records.select(
        unquote_field(get("fields", headers.index("bin"))).alias("bin")
    )
    bin_count = bins.agg(count_distinct(empty_as_null("bin"))).scalar()
    return rows_per_file.agg(
        F.sum("count").alias("rows"), F.max("count").alias("most")
    ).select(
        lit(kind).alias("import_kind"),
        lit(ROW_LIMITS[kind]).cast("long").alias("row_limit"),
        truncate_to_count("rows").alias("row_count"),
        bin_count.alias("bin_count"),
        lit(len(files)).cast("long").alias("file_count"),
        truncate_to_count("most").alias("largest_file_rows"),
    )
