"""Tables that are replaced part by part and stay readable whatever happens.

A table is a folder of Parquet data, each write in a folder of its own, and of
manifests. The newest complete manifest names, for every part of the table, the
write that holds its rows. It is written last, so a load that fails at any point
leaves the table as it was, and running it again gives the result of an
uninterrupted one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PART = "_part"


class VersionedTable:
    """A table at ``path``, made of numbered parts that a write replaces whole.

    Within its part, a row lies in a folder by its ``partition_by`` columns, so
    readers that filter on these skip the other folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partition_by = list(partition_by)

    def _folders(self, path: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def _manifest(self) -> tuple[int, dict[int, str]]:
        """Number of the newest complete manifest, and the write of each part."""
        for name in reversed(self._folders(f"{self.path}/manifests")):
            folder = f"{self.path}/manifests/{name}"
            if "_SUCCESS" in self._folders(folder):
                rows = self.spark.read.schema("part long, version string").parquet(folder).collect()
                return int(name.split("-")[0]), {r.part: r.version for r in rows}
        return 0, {}

    def exists(self) -> bool:
        return self._manifest()[0] > 0

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The current rows, of all parts or only of ``parts``."""
        live = self._manifest()[1]
        wanted = live if parts is None else set(parts) & set(live)
        by_write: dict[str, list[str]] = {}
        for p in sorted(wanted):
            by_write.setdefault(f"{self.path}/data/{live[p]}", []).append(f"{PART}={p}")
        rows = self.spark.createDataFrame([], self.schema)
        placed = StructType([*self.schema, StructField(PART, LongType())])
        for folder, names in by_write.items():
            found = self.spark.read.schema(placed).option("basePath", folder).parquet(*[f"{folder}/{n}" for n in names])
            rows = rows.unionByName(found.select(*self.schema.fieldNames()))
        return rows

    def replace(self, rows: DataFrame, part: Column, parts: Iterable[int] | None = None) -> None:
        """Make ``rows`` the content of ``parts``, of the whole table by default.

        A part that gets no rows is empty from then on. ``part`` gives the part
        of each row and must be one of ``parts``.
        """
        number, live = self._manifest()
        version = uuid.uuid4().hex
        placed = rows.select(*self.schema.fieldNames(), part.cast("long").alias(PART))
        # Rebalancing writes few files a part and splits a part that is large.
        placed.hint("rebalance", PART).write.partitionBy(PART, *self.partition_by).parquet(f"{self.path}/data/{version}")
        prefix = f"{PART}="
        written = [int(f[len(prefix):]) for f in self._folders(f"{self.path}/data/{version}") if f.startswith(prefix)]
        replaced = set(live) if parts is None else set(parts)
        current = {p: v for p, v in live.items() if p not in replaced} | dict.fromkeys(written, version)
        manifest = self.spark.createDataFrame(list(current.items()), "part long, version string")
        manifest.coalesce(1).write.parquet(f"{self.path}/manifests/{number + 1:012d}-{version}")


def parts_of(rows: DataFrame, part: Column) -> list[int]:
    """The parts that ``rows`` touch: at most as many as the table has."""
    return [r[0] for r in rows.select(part.cast("long")).distinct().collect()]
