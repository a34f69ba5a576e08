"""Reading the raw tables and small storage helpers that work on any Hadoop file system."""

from __future__ import annotations

import csv
import io
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One raw table of a source folder (``<source>/<name>.parquet``)."""
    return spark.read.parquet(table_path(source, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Header CSV read as all-text columns, '"' as quote and escape; UTF-8 (BOM tolerated) or Latin-1.

    Types are never inferred: geographic keys such as '09' or '003A' must stay text.
    """
    enc = "ISO-8859-1" if encoding.lower().replace("_", "-") in ("latin-1", "latin1", "iso-8859-1") else encoding
    df = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"')
          .option("escape", '"').option("encoding", enc).option("multiLine", True).csv(path))
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


_EDITION = r"(?<![0-9])([0-9]{4}_[0-9]{2})(?![0-9])"
_HEADER_BYTES = 1 << 16


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files below ``path``, at any depth, whose name ends in ``suffix`` (markers and hidden files left out)."""
    fs, root = _fs(spark, path)
    found, files = [], fs.listFiles(root, True)
    while files.hasNext():
        f = files.next().getPath()
        if f.getName().endswith(suffix) and not f.getName().startswith(("_", ".")):
            found.append(f.toString())
    return sorted(found)


def _header(spark: SparkSession, path: str, encoding: str) -> tuple[str, ...]:
    """Column names of a CSV file; only its beginning is read."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        start = bytes(stream.readNBytes(_HEADER_BYTES))
    finally:
        stream.close()
    # A character may be cut at the end of what was read, which lies beyond the header.
    return tuple(next(csv.reader(io.StringIO(start.decode(encoding, "replace").lstrip("\ufeff"), newline="")), ()))


def read_editions(spark: SparkSession, files: list[str], column_like: str, value_name: str = "value", encoding: str = "UTF-8") -> DataFrame:
    """One column of many CSV snapshots whose headers differ: ``edicion`` and the trimmed value of every record.

    The edition ('YYYY_MM') is the last one in a file's path. The column is the one whose name contains ``column_like``
    in any case; a file without such a column, or with several, is an error. Files with the same header are read
    by one scan, however many they are. Quoted values may hold line breaks, so a file is never split: large
    editions should come in several files.
    """
    layouts: dict[tuple[int, int], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda f: _header(spark, f, encoding), files)
        for path, header in zip(files, headers):
            places = [i for i, name in enumerate(header) if column_like.lower() in name.lower()]
            if len(places) != 1:
                raise ValueError(f"{len(places)} columns like {column_like!r} in {path}")
            if not re.search(_EDITION, path):
                raise ValueError(f"no edition in the path {path}")
            layouts.setdefault((len(header), places[0]), []).append(path)
    if not layouts:
        raise ValueError("no edition files given")
    reader = spark.read.options(header=True, quote='"', escape='"', encoding=encoding, multiLine=True)
    parts = [reader.schema(", ".join(f"c{i} string" for i in range(width))).csv(own).select(
                F.regexp_extract("_metadata.file_path", f".*{_EDITION}", 1).alias("edicion"), F.trim(f"c{place}").alias(value_name))
             for (width, place), own in sorted(layouts.items())]
    return reduce(DataFrame.unionAll, parts)


def read_layer(spark: SparkSession, path: str, columns: list[str], fallback=None) -> DataFrame:
    """Read a written layer's declared columns; an absent or empty layer is an error unless ``fallback``
    (a callable returning the DataFrame to rebuild it from) is given."""
    if path_exists(spark, path):
        df = spark.read.parquet(path)
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"layer {path} lacks columns {missing}")
        if not df.isEmpty():
            return df.select(*columns)
    if fallback is not None:
        return fallback().select(*columns)
    raise ValueError(f"layer {path} is missing or empty")


def write_layer(spark: SparkSession, df: DataFrame, path: str, mode: str = "replace") -> DataFrame:
    """Write a layer. 'replace' writes the new table as it is; 'refill' keeps the existing table's columns
    and types (its declared schema) and replaces only the rows."""
    if mode == "refill" and path_exists(spark, path):
        schema = spark.read.parquet(path).schema
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    elif mode not in ("replace", "refill"):
        raise ValueError(f"unknown mode {mode!r}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` by ``df`` and return it as read back from there."""
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
