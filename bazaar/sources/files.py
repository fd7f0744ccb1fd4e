"""Sales exports stored as files (a folder or a glob on any Hadoop file system).

Files are read whole, one row per file, into the same shape as the upload
table (file_id, file_name, uploaded_at, content), so every export operator
(classification, record splitting, conforming, ingest, merge) works on them
unchanged. Text files are decoded as UTF-8; other files keep NULL content and
are classified as unreadable or unsupported rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.exports import TEXT_EXTENSIONS, extension


def read_export_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every file under ``path`` as an export row.

    file_id is a stable 64-bit hash of the full path, file_name the base name
    and uploaded_at the file's modification time.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    name = F.element_at(F.split("path", "/"), -1)
    text = extension(name).isin(*TEXT_EXTENSIONS)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        name.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.when(text, F.try_validate_utf8(F.col("content").cast("string"))).alias("content"),
    )
