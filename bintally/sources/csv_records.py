"""Parallel reader for CSV files of any size that validates records before returning them.

A field may contain line breaks, so a task that starts in the middle of a file cannot tell whether
it is inside a quoted field (Ge et al., 2019). The reader therefore parses speculatively:

1. Spark splits the files into chunks by byte range. Each task tracks the quote state of its lines
   for both possible start states, and counts the records started and the separators in each record.
2. The chunk summaries are combined in file order. This resolves each chunk's actual start state
   and, via a prefix sum, the index of its first record. It also detects unclosed quotes.
3. Single-line records are split within their partition. Only the lines of multiline records are
   shuffled, to be reassembled.
4. Validation splits only the headers and the chunks that may contain a record with extra fields.

The files are read once and materialized to scratch storage, so the validated data is what gets used
even if the source is overwritten in the meantime. The text stays in the JVM; only a few flags per
line pass through NumPy.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise, repeat
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    some,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bintally.errors import FeedError, MalformedFileError
from bintally.functions.csv import (
    BROKEN,
    CLOSED,
    OPEN,
    unquote_field,
    count_separators,
    split_fields,
    quote_state_after,
)
from bintally.workspace.locations import Location
from bintally.workspace.scratch import materialize_to_parquet
from bintally.workspace.workers import distribute_library

# Maps each possible start state of a chunk to the column holding its speculative parse results.
_START_STATE_COLUMNS = {CLOSED: "if_closed", OPEN: "if_open"}
_PARSER_PROGRESS_SCHEMA = (
    "struct<before:tinyint,after:tinyint,begun:bigint,separators:bigint>"
)
_CHUNK_COLUMNS = ("chunk", "state", "earlier", "file_no", "header_place")

_LONE_CR_PATTERN = r'(?s)\A(?:"[^"]*+"|[^"\r]++)*+\r.'


class CsvRecords(NamedTuple):
    """Parsed contents of a CSV file, or of a folder of files with the same header.

    Attributes:
        headers: Column names, which may be empty or duplicated.
        rows: One row per record, with ``fields`` (still quoted), a zero-based ``file_no``, and
            ``line_no``, a contiguous zero-based index across the files in name order.
        files: Paths of the files that contain a header.
    """

    headers: list[str]
    rows: DataFrame
    files: list[str]


@dataclass
class _ChunkIndex:
    """Chunk metadata in file order. A ``place`` is a zero-based record index, including headers.

    Attributes:
        header_chunks: Chunks in which a file's header starts.
        suspect_chunks: Chunks containing a record with more separators than the first header, or a
            record that spans a chunk boundary and so was only partially counted.
    """

    chunks: list[tuple[int, ...]] = field(default_factory=list)
    files: list[str] = field(default_factory=list)
    header_places: list[int] = field(default_factory=list)
    header_chunks: list[int] = field(default_factory=list)
    suspect_chunks: set[int] = field(default_factory=set)
    unclosed_place: int | None = None
    has_line_breaks: bool = False

    def error_at(self, place: int, reason: str) -> MalformedFileError:
        file_no = bisect_right(self.header_places, place) - 1
        return MalformedFileError(
            self.files[file_no], place - self.header_places[file_no], reason
        )


def read_records(source: Location, required_headers: Sequence[str] = ()) -> CsvRecords:
    """Read and validate UTF-8 CSV with LF or CRLF line endings, or CR line endings throughout.

    Empty lines are skipped, and a record may have fewer fields than the header.

    Raises:
        FeedError: The source does not exist, or lacks a required header.
        MalformedFileError: A quoted field is not properly closed, a record has more fields than the
            header, or a file's header differs from the first file's. Reports the first such record.
    """
    if not source.exists():
        raise FeedError(f"{source} does not exist")
    distribute_library(source.spark)
    line_sep = _detect_line_ending(source)
    lines = materialize_to_parquet(
        _read_lines_with_parser_state(source, line_sep), dense=True
    )
    chunk_index = _build_chunk_index(lines)
    candidates = _assemble_records(
        _get_lines_to_validate(lines, chunk_index, line_sep), chunk_index, line_sep
    )

    # There are few distinct (header, width) shapes, and validation only needs the first of each.
    header = when(col("is_header"), col("fields")).alias("header")
    shape = (header, array_size("fields").alias("width"))
    shapes = _with_fields(candidates).groupBy(*shape).agg(F.min("place").alias("place"))
    header_names = transform(
        "header", lambda name: coalesce(unquote_field(name), lit(""))
    )
    sorted_shapes = sorted(
        shapes.withColumn("header", header_names).collect(), key=itemgetter("place")
    )
    headers = sorted_shapes[0].header if sorted_shapes else []

    missing = [name for name in required_headers if name not in headers]
    if missing and chunk_index.unclosed_place != 0:
        raise FeedError(f"{source} lacks the columns {missing}")
    for shape in sorted_shapes:
        if shape.header not in (None, headers):
            raise chunk_index.error_at(shape.place, "other_header")
        if shape.width > len(headers):
            raise chunk_index.error_at(shape.place, "long_record")
    if chunk_index.unclosed_place is not None:
        raise chunk_index.error_at(chunk_index.unclosed_place, "open_quote")

    records = _assemble_records(lines, chunk_index, line_sep)
    line_no = (col("place") - col("file_no") - 1).alias("line_no")
    rows = _with_fields(records.filter(~col("is_header"))).select(
        "fields", "file_no", line_no
    )
    return CsvRecords(headers, rows, chunk_index.files)


def _get_lines_to_validate(
    lines: DataFrame, chunk_index: _ChunkIndex, line_sep: str
) -> DataFrame:
    """Filter to header lines and suspect chunks. Parquet statistics let the scan skip the rest."""
    if line_sep == "\r":
        # CR-terminated lines may contain a bare LF, making the separator counts unreliable.
        return lines
    chunk = col("chunk")
    in_header = chunk.isin(chunk_index.header_chunks) & (
        col(f"{_START_STATE_COLUMNS[CLOSED]}.begun") == 1
    )
    return lines.filter(in_header | chunk.isin(chunk_index.suspect_chunks))


def _with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` via ``explode``, so it is split once and filters on it are not pushed down."""
    return records.withColumn("fields", explode(array(split_fields(col("text")))))


def _detect_line_ending(source: Location) -> str:
    lines = source.spark.read.text(source.path, lineSep="\n")
    first_row = lines.select(col("value").rlike(_LONE_CR_PATTERN)).first()
    return "\r" if first_row and first_row[0] else "\n"


def _read_lines_with_parser_state(source: Location, line_sep: str) -> DataFrame:
    """Read each line with its chunk ID and the running parser state for both start states."""
    text = col("value")
    file = "_metadata.file_path"
    offset = "_metadata.file_block_start"
    chunk = xxhash64(file, offset).alias("chunk")
    flags = struct(
        chunk,
        text.isin("", "\r").alias("is_empty"),
        *(
            quote_state_after(text, state).alias(name)
            for state, name in _START_STATE_COLUMNS.items()
        ),
        *(
            count_separators(text, state).alias(f"commas_{name}")
            for state, name in _START_STATE_COLUMNS.items()
        ),
    )
    result_fields = ",".join(
        f"{name}:{_PARSER_PROGRESS_SCHEMA}" for name in _START_STATE_COLUMNS.values()
    )
    # Each result depends on the preceding lines, so Spark must not push filters below this UDF.
    track_state_udf = arrow_udf(
        _track_parser_state, f"struct<{result_fields}>"
    ).asNondeterministic()
    lines = source.spark.read.text(source.path, lineSep=line_sep).select(
        col(file).alias("file"),
        col(offset).alias("offset"),
        chunk,
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        track_state_udf(flags).alias("progress"),
    )
    return lines.select("*", "progress.*").drop("progress")


def _track_parser_state(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the running parser state of each line, for both possible chunk start states.

    ``before`` and ``after`` are the quote states around the line. ``begun`` counts the records
    started so far and ``separators`` the current record's separators so far, both within the chunk.
    """
    current_chunk, carry_by_start = None, {}
    for batch in batches:
        chunks, is_empty, *flags = (
            column.to_numpy(zero_copy_only=False) for column in batch.flatten()
        )
        results = []
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunks)) + 1, len(chunks)]
        ):
            if chunks[start] != current_chunk:
                current_chunk = chunks[start]
                carry_by_start = {
                    state: (state, 0, 0) for state in _START_STATE_COLUMNS
                }
            *transitions, commas_if_closed, commas_if_open = (
                flag[start:end] for flag in flags
            )
            progress_arrays = []
            for start_state, (
                state,
                record_count,
                separator_count,
            ) in carry_by_start.items():
                states = _compute_quote_states(state, *transitions)
                before, after = states[:-1], states[1:]
                is_record_start = (before == CLOSED) & ~is_empty[start:end]
                records_started = record_count + np.cumsum(is_record_start)
                commas = np.choose(before, [commas_if_closed, commas_if_open, 0])
                separators = _cumsum_by_record(commas, is_record_start, separator_count)
                carry_by_start[start_state] = (
                    after[-1],
                    records_started[-1],
                    separators[-1],
                )
                progress = dict(
                    before=before,
                    after=after,
                    begun=records_started,
                    separators=separators,
                )
                progress_arrays.append(pa.record_batch(progress).to_struct_array())
            results.append(
                pa.StructArray.from_arrays(
                    progress_arrays, list(_START_STATE_COLUMNS.values())
                )
            )
        yield pa.concat_arrays(results)


def _compute_quote_states(
    state: int, if_closed: np.ndarray, if_open: np.ndarray
) -> np.ndarray:
    """Return the initial state and the state after each line. Only lines with quotes change it."""
    may_change = (if_closed != CLOSED) | (if_open != OPEN)
    transitions = zip(
        if_closed[may_change].tolist(), if_open[may_change].tolist(), repeat(BROKEN)
    )
    states = np.fromiter(
        accumulate(transitions, lambda acc, transition: transition[acc], initial=state),
        np.int8,
    )
    return states[np.concatenate([[0], np.cumsum(may_change)])]


def _cumsum_by_record(
    counts: np.ndarray, is_record_start: np.ndarray, initial: int
) -> np.ndarray:
    """Return a cumulative sum that starts from ``initial`` and resets at each record start."""
    total = initial + np.cumsum(counts, dtype=np.int64)
    return total - np.maximum.accumulate(np.where(is_record_start, total - counts, 0))


def _build_chunk_index(lines: DataFrame) -> _ChunkIndex:
    """Index the chunks in order, stopping at the first file that does not end on a record boundary.

    Collects one row per chunk to the driver, which already lists every chunk to schedule tasks.
    """
    summary_aggs = (
        struct(
            max_by(f"{name}.after", "line"),
            F.max(f"{name}.begun"),
            some(col(f"{name}.after") == OPEN),
            F.max(when(col(f"{name}.begun") == 1, col(f"{name}.separators"))),
            F.max(f"{name}.separators"),
        ).alias(name)
        for name in _START_STATE_COLUMNS.values()
    )
    summaries = lines.groupBy("file", "offset", "chunk").agg(*summary_aggs).collect()
    summaries.sort(key=lambda summary: (unquote(summary.file), summary.offset))

    chunk_index = _ChunkIndex()
    place = 0
    header_separators = 0
    for file, file_summaries in groupby(summaries, itemgetter("file")):
        # ``spanned_chunks`` lists the chunks spanned so far by the record that is still open.
        state = CLOSED
        header_place = place
        spanned_chunks = []
        for summary in file_summaries:
            chunk_index.chunks.append(
                (summary.chunk, state, place, len(chunk_index.files), header_place)
            )
            (
                state,
                records_started,
                has_line_breaks,
                first_separators,
                max_separators,
            ) = summary[_START_STATE_COLUMNS[state]]
            if records_started and place == header_place:
                chunk_index.header_chunks.append(summary.chunk)
            if records_started and place == 0:
                header_separators = first_separators
            if max_separators > header_separators:
                chunk_index.suspect_chunks.add(summary.chunk)
            if spanned_chunks and (records_started or state == CLOSED):
                chunk_index.suspect_chunks.update([*spanned_chunks, summary.chunk])
                spanned_chunks = []
            if state == OPEN:
                spanned_chunks.append(summary.chunk)
            chunk_index.has_line_breaks |= has_line_breaks
            place += records_started
            if state == BROKEN:
                break
        if place > header_place:
            chunk_index.files.append(unquote(file))
            chunk_index.header_places.append(header_place)
        if state != CLOSED:
            chunk_index.unclosed_place = place - 1
            break
    return chunk_index


def _assemble_records(
    lines: DataFrame, chunk_index: _ChunkIndex, line_sep: str
) -> DataFrame:
    """Assemble lines into records with ``text`` and ``place``, stopping before any unclosed one."""
    columns = np.array(chunk_index.chunks, np.int64).reshape(-1, len(_CHUNK_COLUMNS)).T
    chunks = lines.sparkSession.createDataFrame(
        pa.table(dict(zip(_CHUNK_COLUMNS, columns)))
    )

    def get_progress(name: str) -> Column:
        if_closed, if_open = (
            col(f"{state_column}.{name}")
            for state_column in _START_STATE_COLUMNS.values()
        )
        return when(col("state") == OPEN, if_open).otherwise(if_closed)

    place = col("earlier") + get_progress("begun") - 1
    record_key = {
        "place": place,
        "file_no": col("file_no"),
        "is_header": place == col("header_place"),
    }
    keyed_lines = lines.join(broadcast(chunks), "chunk").withColumns(record_key)
    if chunk_index.unclosed_place is not None:
        keyed_lines = keyed_lines.filter(col("place") < chunk_index.unclosed_place)

    is_single_line = (get_progress("before") == CLOSED) & (
        get_progress("after") == CLOSED
    )
    text = col("text")
    records = keyed_lines.filter(is_single_line & ~text.isin("", "\r")).select(
        *record_key, "text"
    )
    if chunk_index.has_line_breaks:
        ordered_lines = sort_array(collect_list(struct("offset", "line", "text")))[
            "text"
        ]
        multiline_groups = keyed_lines.filter(~is_single_line).groupBy(*record_key)
        records = records.union(
            multiline_groups.agg(array_join(ordered_lines, line_sep))
        )
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return records.withColumn("text", without_cr)
