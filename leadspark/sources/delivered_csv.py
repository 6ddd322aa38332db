"""Reading delivered CSV files, whose headers may order, drop or add columns differently.

A single CSV read over files with different headers would take the first file's header for all
of them and silently mix up columns. So stored files are read in one scan for each header. Files kept
whole in a table are cut into records and fields by themselves, and their columns are looked up by
the names in their own first record. A field in double quotes may hold commas, line breaks and
doubled quotes.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.config import EXPECTED_COLUMNS, FEATURES, LABEL, TEXT_COLUMNS
from leadspark.functions.features import feature_map
from leadspark.sources.lines import NoFilesError
from leadspark.sources.tables import read_table

# One field: an optional quoted part, then anything up to a comma or the end of the line.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+(?:[^,\r\n]|\r(?!\n))*+'
RECORD = f"{FIELD}(?:,{FIELD})*+"


def _fields(record: Column) -> Column:
    """The record's field texts without their quotes; empty fields are null."""

    def plain(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1)), plain)


def parse_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each record after the header of each file (``file_name, content``).

    The result holds ``file_name`` and each of ``columns`` as text: null where the file's header
    lacks it. Other columns of a file are dropped, as are a byte-order mark and blank lines.
    """
    text = F.regexp_replace("content", "^﻿", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda r: F.trim(r) != "")
    cut = files.select("file_name", records.alias("_records")).filter(F.size("_records") > 0)
    header = _fields(F.element_at("_records", 1))
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position(F.col("_header"), c).cast("int"))
    lines = (
        cut.withColumn("_header", header)
        .select("file_name", places.alias("_places"), F.explode(F.slice("_records", F.lit(2), F.size("_records"))).alias("_record"))
        .select("file_name", "_places", _fields(F.col("_record")).alias("_fields"))
    )
    return lines.select("file_name", *[F.get("_fields", F.get("_places", F.lit(i)) - 1).alias(c) for i, c in enumerate(columns)])


def _header_of(spark: SparkSession, path: str, most: int = 1 << 16) -> str:
    """The first line of a stored file, without byte-order mark; its first ``most`` bytes are read at most."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = at.getFileSystem(spark._jsc.hadoopConfiguration()).open(at)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(
            spark._jvm.org.apache.commons.io.input.BoundedInputStream(stream, most), "UTF-8"
        ).removeprefix("\ufeff").splitlines()[0]
    except IndexError:
        return ""
    finally:
        stream.close()


def read_files(
    spark: SparkSession, folder: str, pattern: str, columns: Sequence[str], one_line: Sequence[str] = EXPECTED_COLUMNS
) -> DataFrame:
    """The CSV files of ``folder`` that match ``pattern``, on any storage Spark reads; fails when there is none.

    Files with the same header are read together by Spark's CSV reader, so their size has no limit. Only
    the ``one_line`` columns never hold line breaks: files that have no others are also split over tasks.
    Returns ``file_name`` and ``columns`` as text; a column that a file lacks is null, and so are empty fields.
    """
    stored = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path").collect()
    if not stored:
        raise NoFilesError(f"no file {pattern} in {folder}")
    with ThreadPoolExecutor(32) as pool:
        paths = sorted(r["path"] for r in stored)
        headers = list(pool.map(lambda path: _header_of(spark, path), paths))
    by_header: dict[str, list[str]] = {}
    for path, header in zip(paths, headers):
        by_header.setdefault(header, []).append(path)
    lines = None
    for header, files in by_header.items():
        names = next(csv.reader([header]), [])
        # Named by place, since a header may repeat a name; the first one counts.
        reader = spark.read.schema(", ".join(f"c{k} string" for k in range(max(len(names), 1))))
        options = {"header": True, "quote": '"', "escape": '"', "multiLine": not set(names) <= set(one_line)}
        file_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
        found = [F.nullif(F.col(f"c{names.index(c)}"), F.lit("")) if c in names else F.lit(None).cast("string") for c in columns]
        rows = reader.options(**options).csv(files).select(file_name.alias("file_name"), *[x.alias(c) for x, c in zip(found, columns)])
        lines = rows if lines is None else lines.unionAll(rows)
    return lines


def read_history_csv(spark: SparkSession, folder: str, columns: Sequence[str] = (*TEXT_COLUMNS, *FEATURES, LABEL)) -> DataFrame:
    """Every CSV file of the folder."""
    return read_files(spark, folder, "*.csv", columns)


def read_period_csv(
    spark: SparkSession, folder: str, period: str, columns: Sequence[str] = (*TEXT_COLUMNS, *FEATURES, LABEL)
) -> DataFrame:
    """Only the files of exactly ``period`` (``p1_*`` never matches ``p10_*``)."""
    return read_files(spark, folder, f"p{period}_*.csv", columns)


def delivered_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered files kept whole in ``delivered_csv`` as one table of raw lines."""
    files = read_table(spark, base_dir, "delivered_csv")
    if files.isEmpty():
        raise NoFilesError("no delivered file")
    return parse_files(files, (*TEXT_COLUMNS, *FEATURES, LABEL)).select(
        "file_name", *TEXT_COLUMNS, feature_map((f, F.col(f)) for f in FEATURES).alias("features"),
        F.col(LABEL).try_cast("double").cast("int").alias(LABEL),
    )
