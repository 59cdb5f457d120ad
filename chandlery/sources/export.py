"""The raw ERP export: CSV files held as one row per physical line.

``export_lines`` has ``(file_name, line_no, line)``. A file's header is its
line with the smallest ``line_no``; lines that are empty or whitespace only
are skipped. The header of each file is parsed once (one row per file) and
joined to the data lines, so parsing stays a per-line projection spread over
all partitions.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.text import is_blank, split_csv_fields


# The functions that run in Python workers are sent by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Records of one file handed on together.
RECORDS_AT_ONCE = 10_000


def table_name_of(file_name: F.Column) -> F.Column:
    """File name without its final extension, case kept."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def csv_lines(lines: DataFrame) -> DataFrame:
    """Only the lines of files whose name ends in ``.csv`` (any case)."""
    return lines.where(F.lower(F.col("file_name")).endswith(".csv"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name, table_name, header_no, columns``."""
    h = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("header")
    )
    return h.select(
        "file_name",
        table_name_of(F.col("file_name")).alias("table_name"),
        "header_no",
        split_csv_fields(F.col("header")).alias("columns"),
    )


def data_lines(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Non-blank lines after each file's header, split into ``fields``, with
    the header's ``columns`` beside them.

    One file may hold most lines, so the lines are never partitioned by file:
    the header table (one short row per file of the export) is broadcast.
    """
    h = file_headers if file_headers is not None else headers(lines)
    return (
        lines.join(F.broadcast(h), "file_name", "inner")
        .where((F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line")))
        .select(
            "file_name",
            "table_name",
            "line_no",
            "line",
            split_csv_fields(F.col("line")).alias("fields"),
            "columns",
        )
    )


def raw_cells(lines: DataFrame) -> DataFrame:
    """One row per data line and header column: ``file_name, line_no,
    position, column_name, value``. A missing field (short line) is null;
    fields beyond the header are dropped; text is kept exactly as written."""
    d = data_lines(lines)
    return d.select(
        "file_name", "line_no", "fields", F.posexplode("columns").alias("pos", "column_name")
    ).select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.get(F.col("fields"), F.col("pos")).alias("value"),
    )


def file_listing(lines: DataFrame) -> DataFrame:
    """The export's CSV files with header width and non-blank data line count;
    raises when the export holds no CSV file."""
    c = csv_lines(lines)
    h = headers(c)
    counts = data_lines(c, h).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    listing = h.join(counts, "file_name", "left").select(
        "file_name",
        "table_name",
        F.size("columns").cast("int").alias("header_fields"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    )
    if listing.limit(1).count() == 0:
        raise ValueError("the export holds no CSV file")
    return listing


def load_dry_run(lines: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Record count per required table and their total, writing nothing.

    Tables match files by stem, extension in any case. A required table
    without a file raises before anything is returned.
    """
    listing = file_listing(lines).select("table_name", "file_name", F.col("data_lines").alias("records"))
    if required is not None:
        wanted = listing.sparkSession.createDataFrame([(t,) for t in required], "table_name string")
        missing = [r["table_name"] for r in wanted.join(listing, "table_name", "left_anti").collect()]
        if missing:
            raise ValueError(f"no export file for required tables: {sorted(missing)}")
        listing = listing.join(wanted, "table_name", "left_semi")
    total = listing.agg(
        F.lit("TOTAL").alias("table_name"),
        F.lit(None).cast("string").alias("file_name"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
    )
    return listing.unionByName(total)


def table_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """The lines of each table's files, by table name. Their filter compares the
    stored file name, so the scan skips what belongs to other tables."""
    names: dict[str, list[str]] = {}
    for r in lines.select("file_name", table_name_of(F.col("file_name")).alias("table_name")).distinct().collect():
        names.setdefault(r["table_name"], []).append(r["file_name"])
    return {table: lines.where(F.col("file_name").isin(files)) for table, files in sorted(names.items())}


def _records(content: str) -> Iterator[str]:
    """The records of a CSV text: its lines, joined where a line break stands inside quotes."""
    waiting, in_quotes = [], False
    for line in io.StringIO(content, newline="\n"):
        waiting.append(line)
        in_quotes ^= line.count('"') % 2 == 1
        if not in_quotes:
            yield "".join(waiting).removesuffix("\n").removesuffix("\r")
            waiting = []
    if waiting:
        yield "".join(waiting)


def csv_records(files: DataFrame) -> DataFrame:
    """Cut whole CSV files (``file_name``, ``content``) into the layout of
    ``export_lines``: ``file_name, line_no, line``, one row per record.

    A ``line`` may hold line breaks inside quotes; ``line_no`` counts a file's
    records from 0. A quote that is never closed takes the rest of its file, which
    then has the wrong number of fields. A null or empty file has no records.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                records, start = _records(content or ""), 0
                while some := list(islice(records, RECORDS_AT_ONCE)):
                    numbers = pa.array(range(start, start + len(some)), pa.int64())
                    columns = [pa.array([name] * len(some), pa.string()), numbers, pa.array(some, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["file_name", "line_no", "line"])
                    start += len(some)

    return files.select("file_name", "content").mapInArrow(cut, "file_name string, line_no long, line string")


def read_csv_folder(spark, folder: str) -> DataFrame:
    """Read a folder of exported CSV files (extension in any case, not
    recursive) into the line layout the export jobs use: ``file_name, line_no,
    line``. Line numbers ascend within a file and are unique in it.

    Large files are read in splits, by several tasks. A line's number is the
    position in bytes where its split starts plus its place in the split: a
    split has no more lines than bytes, so the next one starts higher. Files of
    one split have their lines numbered from 1. Line ends may be LF or CRLF.
    """
    lines = spark.read.text(folder.rstrip("/") + "/*.[cC][sS][vV]").select(
        F.url_decode(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, place = None, 0
        for batch in batches:
            numbers = []
            for now in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                place = place + 1 if now == split else 1
                split = now
                # A line that begins where a split ends still belongs to it.
                numbers.append(now[1] + place + (now[1] > 0))
            columns = [batch.column(0), pa.array(numbers, pa.int64()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, ["file_name", "line_no", "line"])

    return lines.mapInArrow(number, "file_name string, line_no long, line string")
