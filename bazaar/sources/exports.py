"""Uploaded sales exports: classify each file, split it into header and records.

Exports arrive as one row per uploaded file with the whole text in ``content``.
Their layout varies: comma, semicolon or tab delimiters, quoted fields with
doubled quotes (and possibly line breaks inside quotes), byte-order marks,
Windows line ends, blank and footer lines.

Classification and header splitting are built-in column expressions. Splitting
a file into records needs a left-to-right scan that tracks whether the reader
is inside quotes. That scan gets a file line by line and hands its records on in
small batches, so a task's memory doesn't grow with the number or size of its
files. A single file is never split across tasks, which bounds the work of one
task by the size of the largest upload.
"""

from __future__ import annotations

import logging
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

LOG = logging.getLogger(__name__)

# Extensions the loader accepts, and those it reads as delimited text.
SUPPORTED_EXTENSIONS = ("csv", "txt", "xlsx", "xls")
TEXT_EXTENSIONS = ("csv", "txt")

# Candidate delimiters in tie-break order.
DELIMITERS = (",", ";", "\t")

BOM = "\ufeff"


def extension(file_name: str | Column = "file_name") -> Column:
    """Lower-cased text after the last '.' of the file name."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.lower(F.substring_index(name, ".", -1))


def _without_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^" + BOM, "")


# Unix-lines mode: only LF ends a line, so a CR before it stays part of the
# line and counts as white space.
_NONBLANK_LINE_START = r"(?md)^[^\S\n]*\S"
_FIRST_NONBLANK_LINE = r"(?md)^([^\S\n]*\S.*)$"


def _nonblank_lines(content: Column) -> Column:
    """Number of lines holding something other than white space."""
    return F.regexp_count(_without_bom(content), F.lit(_NONBLANK_LINE_START))


def _first_nonblank_line(content: Column) -> Column:
    """The first line that is not blank, as written (a trailing CR kept)."""
    return F.regexp_extract(_without_bom(content), _FIRST_NONBLANK_LINE, 1)


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def pick_delimiter(header: Column) -> Column:
    """The most frequent of ',', ';' and tab in the header line (ties in that order)."""
    comma, semi, tab = (_count(header, d) for d in DELIMITERS)
    return (
        F.when((comma >= semi) & (comma >= tab), F.lit(","))
        .when(semi >= tab, F.lit(";"))
        .otherwise(F.lit("\t"))
    )


def _fields_outside_quotes(header: Column, delimiter: Column) -> Column:
    unquoted = F.regexp_replace(header, r'"[^"]*("|$)', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, delimiter, F.lit("")))) + 1


def scan_export_files(files: DataFrame) -> DataFrame:
    """Classify every export as ok, header_only, empty, unreadable or unsupported.

    For readable text the header is the first non-blank line; the delimiter is
    chosen from it, header_fields counts its fields outside quotes, and
    data_lines counts the non-blank lines after it. Lines are counted with one
    regular-expression pass over the text rather than by splitting it.
    """
    ext = extension("file_name")
    content = F.col("content")
    nonblank = _nonblank_lines(content)
    status = (
        F.when(~ext.isin(*SUPPORTED_EXTENSIONS) | ext.isNull(), "unsupported")
        .when(content.isNull(), "unreadable")
        .when(nonblank == 0, "empty")
        .when(nonblank == 1, "header_only")
        .otherwise("ok")
    )
    scanned = files.select(
        "file_id", "file_name", ext.alias("extension"), status.alias("status"),
        F.regexp_replace(_first_nonblank_line(content), "\r$", "").alias("_header"),
        nonblank.alias("_nonblank"),
    )
    readable = F.col("status").isin("ok", "header_only")
    delimiter = F.when(readable, pick_delimiter(F.col("_header")))
    return scanned.select(
        "file_id",
        "file_name",
        "extension",
        "status",
        delimiter.alias("delimiter"),
        F.when(readable, _fields_outside_quotes(F.col("_header"), delimiter)).cast("int").alias("header_fields"),
        F.when(F.col("status") == "ok", F.col("_nonblank") - 1).otherwise(0).cast("long").alias("data_lines"),
    )


def log_unusable(scanned: DataFrame) -> None:
    """Log how many classified exports are skipped, by reason."""
    for row in scanned.where("status <> 'ok'").groupBy("status").count().orderBy("status").collect():
        LOG.warning("%d export files skipped: %s", row["count"], row["status"])


def readable_text_files(files: DataFrame) -> DataFrame:
    """Exports with text content and a csv or txt extension."""
    return files.where(F.col("content").isNotNull() & extension("file_name").isin(*TEXT_EXTENSIONS))


def _split_outside_quotes(text: Column, delimiter: Column) -> Column:
    """Split on the delimiter where an even number of quotes follows."""
    pattern = F.concat(
        F.lit("\\Q"), delimiter, F.lit('\\E(?=(?:[^"]*"[^"]*")*[^"]*$)')
    )
    return F.split(text, pattern)


def _unquote(cell: Column) -> Column:
    quoted = cell.rlike(r'^"(.|\n)*"$')
    inner = F.regexp_extract(cell, r'^"((?:.|\n)*)"$', 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def trim_headers(files: DataFrame) -> DataFrame:
    """One row per header cell of each readable text export.

    raw_name is the unquoted cell as written; name has surrounding spaces,
    tabs and carriage returns removed, everything else (case, inner spaces,
    Persian letters, zero-width non-joiners) kept.
    """
    text = readable_text_files(files)
    header = _first_nonblank_line(F.col("content"))
    with_header = text.select("file_id", header.alias("_header")).where(F.col("_header") != "")
    cells = _split_outside_quotes(F.col("_header"), pick_delimiter(F.col("_header")))
    exploded = with_header.select("file_id", F.posexplode(cells).alias("_pos", "_cell"))
    raw = _unquote(F.col("_cell"))
    return exploded.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        raw.alias("raw_name"),
        F.regexp_replace(raw, r"^[ \t\r]+|[ \t\r]+$", "").alias("name"),
    )


# --- records ---------------------------------------------------------------------

# From inside a quoted cell to the quote that closes it; doubled quotes don't.
_CLOSING_QUOTE = re.compile(r'[^"]*+(?:""[^"]*+)*+"')


def ends_in_quotes(line: str, quoted: bool, delimiter: str) -> bool:
    """Whether a quoted cell is open at the end of ``line``; ``quoted`` says
    whether one was at its beginning. Only a cell's first character opens it,
    so inch marks and the like inside a cell are ordinary text."""
    at = 0
    while True:
        if quoted:
            end = _CLOSING_QUOTE.match(line, at)
            if not end:
                return True
            at = end.end()
        elif line.startswith('"', at):
            quoted, at = True, at + 1
            continue
        quoted = False
        at = line.find(delimiter, at) + 1
        if not at:
            return False


def join_lines(lines: Iterable[str]) -> Iterator[str]:
    """Records of a delimited text, given line by line: lines are joined while a quoted cell is open.

    Records end at LF or CRLF outside double quotes; a CR before the LF is
    dropped. Blank records are skipped. If a quote is never closed, the lines
    from there on are records of their own; only they are held until the end.
    """
    delimiter, begun, quoted = None, [], False
    for line in lines:
        if delimiter is None:
            if not line.strip():
                continue
            delimiter = choose_delimiter(line)
        begun.append(line)
        if quoted or '"' in line:
            quoted = ends_in_quotes(line.removesuffix("\r"), quoted, delimiter)
        if not quoted:
            record = "\n".join(begun).removesuffix("\r")
            begun.clear()
            if record.strip():
                yield record
    yield from filter(str.strip, (line.removesuffix("\r") for line in begun))


def iter_records(text: str) -> Iterator[str]:
    """Records of a whole delimited text (see ``join_lines``)."""
    return join_lines(text.removeprefix(BOM).split("\n"))


def split_records(text: str) -> list[str]:
    """All records of a delimited text (see ``iter_records``)."""
    return list(iter_records(text))


def choose_delimiter(header: str) -> str:
    """Most frequent of ',', ';' and tab in the header (ties in that order)."""
    counts = [header.count(d) for d in DELIMITERS]
    return DELIMITERS[counts.index(max(counts))]


def split_cells(record: str, delimiter: str) -> list[str]:
    """Cells of one record; quoted cells lose their quotes, doubled quotes become one."""
    if '"' not in record:
        return record.split(delimiter)
    cells, at = [], 0
    while at <= len(record):
        text = ""
        if record.startswith('"', at) and (end := _CLOSING_QUOTE.match(record, at + 1)):
            text, at = record[at + 1 : end.end() - 1].replace('""', '"'), end.end()
        stop = record.find(delimiter, at)
        stop = len(record) if stop < 0 else stop
        cells.append(text + record[at:stop])
        at = stop + 1
    return cells


def parse_delimited(text: str | None) -> dict | None:
    """Delimiter, header cells and data records of one export's text."""
    if text is None:
        return None
    records = split_records(text)
    if not records:
        return None
    delimiter = choose_delimiter(records[0])
    return {
        "delimiter": delimiter,
        "header": split_cells(records[0], delimiter),
        "records": [split_cells(r, delimiter) for r in records[1:]],
    }


# Records handed on together.
_BATCH_RECORDS = 2000
_CELLS = pa.list_(pa.string())

# Everything up to the end of the first line with a letter or digit, if no quote stands there.
_PLAIN_BEGINNING = r'\A[^"\p{L}\p{N}]*+[^"\n]++(?=\n)'


def _each_export(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[pa.Scalar], Iterator[str]]]:
    """The columns and lines of one export after another; a NULL line ends each.

    Lines that the caller leaves are passed over.
    """
    rows = ((batch, i, line) for batch in batches for i, line in enumerate(batch.column(batch.num_columns - 1).to_pylist()))
    for batch, i, first in rows:
        rest = takewhile(lambda line: line is not None, (line for _, _, line in rows))
        yield [column[i] for column in batch.columns[:-1]], chain([first.removeprefix(BOM)], rest)
        deque(rest, maxlen=0)


def _read_lines(
    files: DataFrame, columns: tuple[str, ...], text: Column, found: StructType, read: Callable[[Iterator[str]], Iterator[list[pa.Array]]]
) -> DataFrame:
    """What ``read`` finds in the lines of each readable text export, beside ``columns`` of its file."""
    exports = readable_text_files(files)
    lines = exports.select(*columns, F.explode(F.array_append(F.split(text, "\n"), F.lit(None).cast("string"))).alias("_line"))
    schema = StructType([exports.schema[c] for c in columns] + found.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for about, export in _each_export(batches):
            for arrays in read(export):
                same = [pa.repeat(value, len(arrays[0])) for value in about]
                yield pa.RecordBatch.from_arrays(same + arrays, schema.names)

    return lines.mapInArrow(run, schema)


def _as_cells(header: list[str]) -> pa.Scalar:
    return pa.scalar(header, _CELLS)


def read_records(
    files: DataFrame, columns: tuple[str, ...] = ("file_id",),
    describe: Callable[[list[str]], pa.Scalar] = _as_cells, described: DataType = ArrayType(StringType()),
) -> DataFrame:
    """One row per data record of each readable text export.

    Holds ``columns`` of the file, ``record_no``, ``header`` and ``cells``. The
    header is given as ``describe`` puts it, which is asked once per file.
    """

    def read(lines: Iterator[str]) -> Iterator[list[pa.Array]]:
        records = join_lines(lines)
        for first in islice(records, 1):
            delimiter, number = choose_delimiter(first), 1
            header = describe(split_cells(first, delimiter))
            while cells := [split_cells(record, delimiter) for record in islice(records, _BATCH_RECORDS)]:
                yield [pa.array(range(number, number + len(cells)), pa.int64()), pa.repeat(header, len(cells)), pa.array(cells, _CELLS)]
                number += len(cells)

    found = StructType().add("record_no", LongType()).add("header", described).add("cells", ArrayType(StringType()))
    return _read_lines(files, columns, F.col("content"), found, read)


def read_headers(files: DataFrame, columns: tuple[str, ...], describe: Callable[[list[str]], pa.Scalar], described: DataType) -> DataFrame:
    """One row per readable text export: ``columns`` of the file and its ``header`` as
    ``describe`` puts it. Records are left unread."""

    def read(lines: Iterator[str]) -> Iterator[list[pa.Array]]:
        for first in islice(join_lines(lines), 1):
            yield [pa.repeat(describe(split_cells(first, choose_delimiter(first))), 1)]

    plain = F.regexp_extract("content", _PLAIN_BEGINNING, 0)
    text = F.when(plain != "", plain).otherwise(F.col("content"))
    return _read_lines(files, columns, text, StructType().add("header", described), read)


def read_export_rows(files: DataFrame) -> DataFrame:
    """One row per data record of each readable text export: its number in the
    file, the header cells and the record's cells, all as written."""
    return read_records(files)
