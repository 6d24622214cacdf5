"""CSV feed files and Parquet catalog datasets."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# CSV options shared by writer and reader: RFC 4180 quoting (a quote inside a
# value is doubled) and values kept exactly, surrounding spaces included.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write rows as header CSV files to a new location, quoting values where needed."""
    df.write.options(**CSV_OPTIONS).csv(path)


def feed_headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The CSV files under ``path`` by header: (column names, files).

    One job finds the first line of every file that isn't blank; Spark's CSV
    reader then names the columns of one file for each different line.
    """
    lines = spark.read.text(path)
    in_order = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id(), "value")
    first = lines.where(F.length(F.trim("value")) > 0).select(F.input_file_name().alias("file"), in_order.alias("line")) \
        .groupBy("file").agg(F.min("line")["value"].alias("header"))
    header_of = {row["file"]: row["header"] for row in first.collect()}
    alike: dict[str | tuple[str], list[str]] = {}
    for file in sorted(lines.inputFiles()):  # one without such a line is looked at on its own
        alike.setdefault(header_of.get(file, (file,)), []).append(_literal_path(unquote(file)))
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    groups: dict[tuple[str, ...], list[str]] = {}
    for files in alike.values():
        groups.setdefault(tuple(reader.csv(files[0]).columns), []).extend(files)
    return [(list(header), sorted(files)) for header, files in sorted(groups.items())]


def _literal_path(path: str) -> str:
    """A path in which characters that would stand for a pattern of names stand for themselves."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_feed_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                  headers: list[tuple[list[str], list[str]]] | None = None) -> DataFrame:
    """Read header CSV files with every column as text, binding columns by each file's own header.

    Files may differ in the order and the set of their columns; a column that
    a file lacks reads as null.  Values may span lines.  Empty cells read as
    null.  When ``columns`` is given, the result has exactly those columns, in
    that order, whatever the order in the files.  ``headers`` are those of
    ``feed_headers``, if they are known already.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").option("basePath", path)
    text = lambda header: T.StructType([T.StructField(c, T.StringType()) for c in header])
    groups = feed_headers(spark, path) if headers is None else headers
    if not groups:
        return spark.createDataFrame([], text(columns or []))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                [reader.schema(text(header)).csv(files) for header, files in groups])
    if columns is None:
        return df
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def header_differences(spark: SparkSession, headers: list[tuple[list[str], list[str]]], expected: list[str]) -> DataFrame:
    """Per CSV file: the expected columns that its header lacks and the columns it adds."""
    rows = [(file, [c for c in expected if c not in header], [c for c in header if c not in expected])
            for header, files in headers for file in files]
    return spark.createDataFrame(rows, "file string, missing array<string>, extra array<string>")


def mirror_catalog(spark: SparkSession, path: str, mirror: str | None) -> None:
    """Copy the written catalog at ``path`` to a second location; ``None`` skips it."""
    if mirror:
        spark.read.parquet(path).write.mode("overwrite").parquet(mirror)


def read_catalog(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing is there; other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
