"""Delimited exports too large for one task, read from storage by many.

Whether a line begins a record depends on everything before it: a line break
inside a quoted cell doesn't end a record. So a file is read in three steps:

1. Its lines are stored once, in the slices by which Spark reads the file.
2. Each slice reports, for each delimiter and for a beginning inside and outside
   quotes, how it would end and how many records it would begin. These reports,
   one row for each slice, are enough to tell how every slice really begins.
3. Each slice then splits its own lines into numbered records. Only records that
   cross from one slice into the next are put together by a shuffle.

The records are those that ``exports.iter_records`` finds from front to back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from bazaar.session import reliable_checkpoint
from bazaar.sources.exports import BOM, DELIMITERS, choose_delimiter, ends_in_quotes, split_cells

# What a slice reports: lists hold a value for each delimiter, outside quotes first.
_REPORT = """file string, start long, first_line string, nonblank long,
quoted array<boolean>, begun array<long>, opened array<long>, begun_before array<long>, nonblank_before array<long>"""
# How a slice begins: ``plain_from`` is the line from which quotes mean nothing (-1 for none).
_BEGINNING = "file string, start long, delimiter string, quoted boolean, number long, plain_from long, crossed boolean"


def _runs(batches) -> Iterator[tuple[str, int, pa.Table, bool]]:
    """The consecutive rows of each slice in a task, batch by batch; the last item tells if a slice is new."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        files, starts = table["file"].to_pylist(), table["start"].to_pylist()
        first = 0
        for i in range(1, len(files) + 1):
            if i == len(files) or (files[i], starts[i]) != (files[first], starts[first]):
                key = (files[first], starts[first])
                yield *key, table.slice(first, i - first), key != last
                last, first = key, i


class _Report:
    """Follows a slice under every assumption about its delimiter and beginning."""

    def __init__(self, file: str, start: int):
        self.file, self.start, self.first_line, self.lines, self.nonblank = file, start, None, 0, 0
        self.cases = [
            {"delimiter": d, "quoted": q, "begun": 0, "opened": -1, "begun_before": 0, "nonblank_before": 0}
            for d in DELIMITERS for q in (False, True)
        ]

    def add(self, values: pa.ChunkedArray) -> None:
        filled = pc.match_substring_regex(values, r"\S").to_pylist()
        if self.first_line is None and True in filled:
            self.first_line = values[filled.index(True)].as_py()
        at, count = 0, self.nonblank
        with_quotes = pc.indices_nonzero(pc.match_substring(values, '"')).to_pylist()
        for i in with_quotes:
            between = sum(filled[at:i])
            line = values[i].as_py().removesuffix("\r")
            for case in self.cases:
                was = case["quoted"]
                if not was:
                    case["begun"] += between
                case["quoted"] = ends_in_quotes(line, was, case["delimiter"])
                if not was:
                    if case["quoted"]:
                        case |= {"opened": self.lines + i, "begun_before": case["begun"], "nonblank_before": count + between}
                    case["begun"] += 1
            count += between + 1
            at = i + 1
        rest = sum(filled[at:])
        for case in self.cases:
            if not case["quoted"]:
                case["begun"] += rest
        self.nonblank = count + rest
        self.lines += len(values)

    def row(self) -> dict:
        lists = {k: [c[k] for c in self.cases] for k in ("quoted", "begun", "opened", "begun_before", "nonblank_before")}
        return {"file": self.file, "start": self.start, "first_line": self.first_line, "nonblank": self.nonblank, **lists}


_REPORT_ARROW = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("first_line", pa.string()), ("nonblank", pa.int64()), ("quoted", pa.list_(pa.bool_()))]
    + [(c, pa.list_(pa.int64())) for c in ("begun", "opened", "begun_before", "nonblank_before")]
)


def _report_slices(batches):
    report = None
    for file, start, rows, new in _runs(batches):
        if new:
            if report:
                yield pa.RecordBatch.from_pylist([report.row()], schema=_REPORT_ARROW)
            report = _Report(file, start)
        report.add(rows["value"])
    if report:
        yield pa.RecordBatch.from_pylist([report.row()], schema=_REPORT_ARROW)


def _chain(slices: pd.DataFrame) -> pd.DataFrame:
    """How each slice of one file begins, from the reports of those before it."""
    slices = slices.sort_values("start").to_dict("records")
    delimiter = choose_delimiter(next((s["first_line"] for s in slices if isinstance(s["first_line"], str)), "").removeprefix(BOM))
    out, quoted, number, opening = [], False, 0, None
    for i, s in enumerate(slices):
        case = 2 * DELIMITERS.index(delimiter) + quoted
        out.append([s["file"], s["start"], delimiter, bool(quoted), number, -1, bool(quoted)])
        number += s["begun"][case]
        if s["opened"][case] >= 0:
            opening = (i, case)
        quoted = s["quoted"][case]
        out[-1][-1] |= bool(quoted)
    if quoted:
        # The last quote is never closed: from its line on, every line is a record.
        i, case = opening
        out[i][5] = slices[i]["opened"][case]
        number = out[i][4] + slices[i]["begun_before"][case] + slices[i]["nonblank"] - slices[i]["nonblank_before"][case]
        for k in range(i + 1, len(slices)):
            out[k][3:6] = [False, number, 0]
            number += slices[k]["nonblank"]
    return pd.DataFrame(out, columns=["file", "start", "delimiter", "quoted", "number", "plain_from", "crossed"])


def _split_slices(wanted: Callable[[int, bool], bool]):
    """Records of each slice with their numbers; ``whole`` is false for parts of a record that other slices share.

    ``wanted`` tells by number and wholeness which ones to return.
    """

    def run(batches):
        found, open_lines = [], []

        def close(whole: bool):
            text = "\n".join(open_lines)
            open_lines.clear()
            if (text.strip() or not whole) and wanted(number, whole):
                found.append((file, start, number, delimiter, whole, text))

        def made():
            columns = list(zip(*found)) or [[]] * 6
            found.clear()
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["file", "start", "number", "delimiter", "whole", "text"]
            )

        line_no = 0
        for key_file, key_start, rows, new in _runs(batches):
            if new:
                if open_lines:
                    close(False)
                file, start, line_no = key_file, key_start, 0
                delimiter, quoted, number, plain_from = (rows[c][0].as_py() for c in ("delimiter", "quoted", "number", "plain_from"))
                shared = quoted
            for line in rows["value"].to_pylist():
                if not quoted and line.strip():
                    number += 1
                open_lines.append(line)
                plain = 0 <= plain_from <= line_no
                quoted = not plain and (quoted or '"' in line) and ends_in_quotes(line.removesuffix("\r"), quoted, delimiter)
                if not quoted:
                    close(not shared)
                    shared = False
                line_no += 1
            yield made()
        if open_lines:
            close(False)
            yield made()

    return run


_RECORDS = "file string, start long, number long, delimiter string, whole boolean, text string"


@F.pandas_udf(ArrayType(StringType()))
def _cells(records: pd.Series, delimiters: pd.Series) -> pd.Series:
    return pd.Series([split_cells(r.removesuffix("\r"), d) for r, d in zip(records, delimiters)])


def read_large_exports(spark: SparkSession, path: str) -> DataFrame:
    """Data records of the delimited files at ``path`` (a file, folder or glob).

    Returns file (its path), record_no (from 1), header and cells, all as written,
    like ``exports.read_export_rows`` does for uploads held in a table. Files
    without a record after the header give no rows.
    """
    # The slices must not change between the steps, even if executors are lost.
    lines = reliable_checkpoint(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
            F.when(F.col("_metadata.file_block_start") == 0, F.regexp_replace("value", "^" + BOM, "")).otherwise(F.col("value")).alias("value"),
        )
    )
    slices = reliable_checkpoint(lines.mapInArrow(_report_slices, _REPORT).groupBy("file").applyInPandas(_chain, _BEGINNING))

    def records(of: DataFrame, wanted: Callable[[int, bool], bool]) -> DataFrame:
        # One row for each slice of a file, about 128 MB of text.
        placed = lines.join(F.broadcast(of), ["file", "start"])
        return placed.select("file", "start", "value", "delimiter", "quoted", "number", "plain_from").mapInArrow(_split_slices(wanted), _RECORDS)

    parts = records(slices.where("crossed"), lambda number, whole: not whole)
    joined = parts.groupBy("file", "number", "delimiter").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "text"))), lambda p: p["text"]), "\n").alias("text")
    )
    joined = reliable_checkpoint(joined.where(r"text rlike '\\S'"))
    columns = ["file", "number", "delimiter", "text"]
    first = records(slices.where("number = 0"), lambda number, whole: whole and number == 1).select(*columns)
    headers = first.union(joined.where("number = 1").select(*columns)).select("file", _cells("text", "delimiter").alias("header"))
    whole = records(slices, lambda number, whole: whole and number > 1).select(*columns)
    return whole.union(joined.where("number > 1").select(*columns)).join(F.broadcast(headers), "file").select(
        "file", (F.col("number") - 1).alias("record_no"), "header", _cells("text", "delimiter").alias("cells")
    )
