"""Read the CSV files that the tills export.

Each file's header must be validated before loading, and a file may mix LF and CRLF line endings.
``spark.read.csv`` supports neither, and it cannot split files with quoted line breaks. Instead, tasks
stream byte ranges through the standard ``csv`` parser. Each task reads the records that start in its
range, so it only needs to know whether its first line starts inside quotes. No file content is shuffled.
"""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import extract_file_number
from tillstar.operators.batches import Batches, Columns, map_batches, map_partitions
from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.sources.files import resolve_file_system
from tillstar.sources.scratch import Materializer
from tillstar.tables import EXPORT_COLUMNS

OK = "ok"
SKIPPED = "skipped"
EMPTY = "empty"
BAD_HEADER = "bad_header"
UNTERMINATED = "unterminated"
"""The file has an unclosed quote, or a field or line longer than ``MAX_FIELD_SIZE``. The whole file is rejected."""

MAX_FIELD_SIZE = 2**25

RANGE_BYTES = 2**24
"""Size of the file split that one task reads. It does not affect the result."""

_TASK_BYTES = 2**26
_FILE_OPEN_COST_BYTES = 2**16
_BUFFER_BYTES = 2**20
_FILE_COLUMNS = ("file_name", "arrived_at")
# The parser would end a record at a lone CR, so use a surrogate as a placeholder. Decoded text never contains one.
_LONE_CR = re.compile(r"\r(?!\n)")
_STAND_IN = "\udc0d"


def is_export(file_name: Column) -> Column:
    return file_name.rlike(r"\.[cC][sS][vV]\z")


class _CsvRangeReader:
    """Iterate over the records in lines that start within ``[start, end)``. An empty line yields a record with no fields."""

    def __init__(
        self,
        stream: BinaryIO,
        start: int = 0,
        end: float = math.inf,
        in_quotes: bool = False,
    ):
        stream.seek(max(0, start - 1))
        self.position = start and start - 1 + len(stream.readline(MAX_FIELD_SIZE))
        self.ended_in_quotes = self._lines_ended = self._stood_in = False
        csv.field_size_limit(MAX_FIELD_SIZE)
        self._parser = csv.reader(chain(['"\n'] * in_quotes, self._lines(stream, end)))

    def _lines(self, stream: BinaryIO, end: float) -> Iterator[str]:
        while self.position < end and (line := stream.readline(MAX_FIELD_SIZE + 1)):
            if len(line) > MAX_FIELD_SIZE:
                raise csv.Error("the line does not end")
            self.position += len(line)
            text = line.decode(errors="replace")
            if "\r" in text.removesuffix("\r\n"):
                text, self._stood_in = _LONE_CR.sub(_STAND_IN, text), True
            yield text
        self._lines_ended = True

    def __iter__(self) -> _CsvRangeReader:
        return self

    def __next__(self) -> list[str]:
        self._stood_in = False
        fields = next(self._parser)
        self.ended_in_quotes = self._lines_ended
        return (
            [field.replace(_STAND_IN, "\r") for field in fields]
            if self._stood_in
            else fields
        )


def _open(location: str) -> BinaryIO:
    file_system, path = resolve_file_system(location)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _ends_in_quotes(byte_range: dict, starts_in_quotes: bool) -> bool:
    with _open(byte_range["path"]) as stream:
        reader = _CsvRangeReader(
            stream, byte_range["start"], byte_range["end"], starts_in_quotes
        )
        try:
            return any(reader.ended_in_quotes for _ in reader)
        except csv.Error:
            return True


def _compute_quote_states(batch: pa.RecordBatch) -> Columns:
    end_states = [
        [_ends_in_quotes(byte_range, False), _ends_in_quotes(byte_range, True)]
        for byte_range in batch.to_pylist()
    ]
    return batch["path"], batch["start"], end_states


def _ranges(exports_df: DataFrame, num_partitions: int) -> DataFrame:
    """Split each file into byte ranges, with ``in_quotes`` giving the parser state at the start of each range.

    All but the last range of a file are parsed from both initial states. Only the two resulting flags per range are aggregated.
    """
    first_ranges_df = exports_df.selectExpr("*", "0L as start", "false as in_quotes")
    large_files_df = exports_df.filter(F.col("size") > RANGE_BYTES)
    leading_ranges_df = large_files_df.selectExpr(
        "path",
        f"explode(sequence(0L, size - {RANGE_BYTES + 1}, {RANGE_BYTES})) as start",
    )
    leading_ranges_df = leading_ranges_df.withColumn(
        "end", F.col("start") + RANGE_BYTES
    ).repartition(num_partitions, "path", "start")
    transitions_df = map_batches(
        leading_ranges_df,
        _compute_quote_states,
        "path string, start bigint, outcomes array<boolean>",
    )
    start_states_expr = """aggregate(sort_array(collect_list((start, outcomes))).outcomes, array(if(true, false, null)),
        (states, outcomes) -> array_append(states, outcomes[int(element_at(states, -1))])) as states"""
    remaining_ranges_df = large_files_df.join(
        transitions_df.groupBy("path").agg(F.expr(start_states_expr)), "path"
    )
    remaining_ranges_df = remaining_ranges_df.select(
        *exports_df.columns, F.posexplode("states").alias("start", "in_quotes")
    ).filter("start > 0")
    ranges_df = first_ranges_df.unionByName(
        remaining_ranges_df.withColumn(
            "start", F.col("start").cast("bigint") * RANGE_BYTES
        )
    )
    return ranges_df.withColumn("end", F.col("start") + RANGE_BYTES).repartition(
        num_partitions, "path", "start"
    )


def _check_header(stream: BinaryIO) -> tuple[str, int]:
    """Validate the header and return the file status and the header's end offset."""
    reader = _CsvRangeReader(stream)
    try:
        header = next(filter(None, reader), None)
    except csv.Error:
        return BAD_HEADER, 0
    is_valid = header == list(EXPORT_COLUMNS) and not reader.ended_in_quotes
    return OK if is_valid else BAD_HEADER if header else EMPTY, reader.position


def _read_range(byte_range: dict) -> Iterator[tuple[str, list]]:
    """Yield ``(status, records)`` chunks. A file's first range also yields one None record as a file-level marker."""
    with _open(byte_range["path"]) as stream:
        status, header_end = _check_header(stream)
        if byte_range["start"] == 0:
            yield status, [None]
        if status != OK:
            return
        in_quotes = byte_range["in_quotes"] and byte_range["start"] > header_end
        reader = _CsvRangeReader(
            stream, max(byte_range["start"], header_end), in_quotes=in_quotes
        )
        try:
            if in_quotes:
                next(reader)
            while reader.position < min(byte_range["end"], byte_range["size"]):
                records, chunk_end = [], min(
                    byte_range["end"],
                    byte_range["size"],
                    reader.position + _BUFFER_BYTES,
                )
                while reader.position < chunk_end:
                    records.append(next(reader))
                yield OK, list(filter(None, records))
        except csv.Error:
            yield UNTERMINATED, [None]
        if reader.ended_in_quotes:
            yield UNTERMINATED, [None]


def _read_ranges(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for row_index, byte_range in enumerate(batch.to_pylist()):
            for status, records in _read_range(byte_range):
                file_metadata = (
                    *(batch[name][row_index] for name in _FILE_COLUMNS),
                    status,
                )
                yield *(
                    pa.repeat(value, len(records)) for value in file_metadata
                ), records


def read_records(files: DataFrame, keep: Materializer) -> DataFrame:
    """Materialize the files' records and return ``file_name``, ``arrived_at``, ``file_id``, ``status`` and ``fields``.

    Every file gets one marker row with null ``fields``. A file is ``ok`` only if it is a ``.csv`` with the
    exact expected header and no unclosed quotes, in which case it also gets one row per data record.
    A quote that is not at the start of a field, as in ``leash 5"``, is treated as a literal character.
    """
    files = keep(files)
    exports_df = files.filter(is_export(F.col("file_name")))
    (scan_cost_bytes,) = exports_df.agg(
        F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (scan_cost_bytes or 0) // _TASK_BYTES,
    )
    schema = (
        "file_name string, arrived_at timestamp, status string, fields array<string>"
    )
    records_df = keep(
        map_partitions(_ranges(exports_df, num_partitions), _read_ranges, schema)
    )

    unterminated_df = records_df.filter(F.col("status") == UNTERMINATED).select(
        *_FILE_COLUMNS, "status"
    )
    if not unterminated_df.isEmpty():
        rejected_files_df = unterminated_df.select("file_name").distinct()
        records_df = union_all(
            [
                lookup_join(
                    records_df,
                    rejected_files_df,
                    ["file_name"],
                    ["fields"],
                    "left_anti",
                ),
                unterminated_df.distinct(),
            ]
        )
    skipped_df = files.filter(~is_export(F.col("file_name"))).select(
        *_FILE_COLUMNS, F.lit(SKIPPED).alias("status")
    )
    return union_all([records_df, skipped_df]).withColumn(
        "file_id", extract_file_number(F.col("file_name"))
    )


def field(name: str) -> Column:
    """Extract the named export column from a record. Empty fields and missing trailing fields become null."""
    return F.expr(f"nullif(get(fields, {EXPORT_COLUMNS.index(name)}), '')")


def parse_records(records_df: DataFrame) -> DataFrame:
    """Convert records to staging rows with ``file_id`` and the export columns. Extra fields are dropped."""
    return records_df.filter("fields is not null").select(
        "file_id", *[field(name).alias(name) for name in EXPORT_COLUMNS]
    )
