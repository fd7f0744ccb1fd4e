"""Add columns computed from one text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from bazaar.llm.store import map_batches


def annotate(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    fields: StructType | str,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from its ``text`` column.

    ``compute`` takes a batch of texts and returns one array for each of
    ``fields``. ``carry`` names the input columns to keep, all by default. A
    computed column replaces an input column of the same name.
    """
    added = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    new = {f.name for f in added}
    kept = [i for i, c in enumerate(df.columns) if (carry is None or c in carry) and c not in new]
    source = df.columns.index(text)
    # Names by position: input columns may clash with each other or with ours.
    read = df.toDF(*[f"c{i}" for i in range(len(df.columns))]).select(*[f"c{i}" for i in sorted({*kept, source})])
    schema = StructType(
        [StructField(f"c{i}", df.schema[i].dataType) for i in kept]
        + [StructField(f"r{i}", f.dataType) for i, f in enumerate(added)]
    )
    names = [f.name for f in schema]

    def run(batches):
        for batch in batches:
            made = compute(batch.column(f"c{source}"))
            yield pa.RecordBatch.from_arrays([batch.column(f"c{i}") for i in kept] + list(made), names=names)

    return map_batches(read, run, schema).toDF(*[df.columns[i] for i in kept], *added.names)
