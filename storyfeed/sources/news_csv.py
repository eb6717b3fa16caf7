"""Article CSV folders.

Every file of the folder is read as CSV whose first record is a header.  Files
may order their columns differently, so the headers are read first (one small
read per file, inside tasks), files with the same header are read together
with that layout, and the layouts are united by field name.  Quoted cells may
span lines, so files are read whole (``multiLine``); parallelism is the number
of files.  The unnamed first column is the file's running row number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storyfeed.functions.cells import MISSING_MARKERS, date_cell, int32_cell, missing_to_null, number_cell
from storyfeed.schemas import NEWS_FIELDS
from storyfeed.session import ship_package
from storyfeed.sources.archive import arrow_filesystem, decoded_path

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Header names the row-number column may carry.
ROW_NUMBER_HEADERS = ("", "Unnamed: 0")
CELLS_SCHEMA = ", ".join(["source_file string", "row_num long", *[f"{name} string" for name in NEWS_FIELDS], "raw_id string"])


def file_names(folder: str) -> list[str]:
    """The files directly in ``folder``, without names that start with ``_`` or ``.``."""
    from pyarrow import fs

    filesystem, base = arrow_filesystem(folder)
    infos = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    return [i.base_name for i in infos if i.type == fs.FileType.File and not i.base_name.startswith(("_", "."))]


def file_layouts(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """File names by header: the first record that isn't an empty line.  A file without one is left out."""
    ship_package(spark)

    def first_records(batches):
        import csv
        import io
        import sys

        csv.field_size_limit(sys.maxsize)
        filesystem, base = arrow_filesystem(folder)
        for batch in batches:
            headers = []
            for name in batch["name"]:
                with filesystem.open_input_stream(f"{base}/{name}") as handle:
                    text = io.TextIOWrapper(io.BufferedReader(handle), "utf-8-sig", errors="replace", newline="")
                    headers.append(next(filter(None, csv.reader(text)), []))
            yield pd.DataFrame({"name": list(batch["name"]), "header": headers})

    if not names:
        return {}
    tasks = min(len(names), spark.sparkContext.defaultParallelism)
    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(tasks)
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in files.mapInPandas(first_records, "name string, header array<string>").collect():
        if row["header"]:
            layouts.setdefault(tuple(row["header"]), []).append(row["name"])
    return layouts


def _read_layout(
    spark: SparkSession, folder: str, header: Sequence[str], names: Sequence[str], markers: Sequence[str]
) -> DataFrame:
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(header))])
    # Spark takes paths for patterns, in which these characters have a meaning.
    paths = [f"{folder.rstrip('/')}/" + re.sub(r"([{}\[\]*?\\])", r"\\\1", name) for name in sorted(names)]
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)

    def cell(*wanted: str):
        at = next((i for i, name in enumerate(header) if name in wanted), None)
        return F.lit(None).cast("string") if at is None else F.col(f"_c{at}")

    return rows.select(
        decoded_path(F.col("_metadata.file_name")).alias("source_file"),
        cell(*ROW_NUMBER_HEADERS).try_cast("bigint").alias("row_num"),
        *[missing_to_null(cell(name), markers).alias(name) for name in NEWS_FIELDS],
        cell("id").alias("raw_id"),
    )


def type_cells(cells: DataFrame) -> DataFrame:
    """Typed article rows from text cells; a cell failing its type is null."""
    return cells.select(
        "source_file",
        "row_num",
        int32_cell(F.col("id")).alias("id"),
        "title",
        "publication",
        "author",
        date_cell(F.col("date")).alias("date"),
        number_cell(F.col("year")).cast("float").alias("year"),
        number_cell(F.col("month")).cast("float").alias("month"),
        "url",
        "content",
    )


def read_news_cells(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Text cells of every article row, bound by header name: of the whole folder, or of the files named."""
    layouts = file_layouts(spark, folder, file_names(folder) if names is None else names)
    parts = [_read_layout(spark, folder, header, files, markers) for header, files in sorted(layouts.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], CELLS_SCHEMA)


def scan_news(spark: SparkSession, folder: str) -> DataFrame:
    """Typed article rows of every CSV file in the folder, repeats kept."""
    return type_cells(read_news_cells(spark, folder))


def bad_cells(cells: DataFrame) -> DataFrame:
    """Rows whose present cells fail their types, naming the failing columns.

    A present id fails unless it is digits within 32 bits; a present date
    unless it is a valid yyyy-MM-dd; a present year or month unless it is a
    number.  Columns are listed in the order id, date, year, month.
    """
    checks = [
        ("id", int32_cell(F.col("id"))),
        ("date", date_cell(F.col("date"))),
        ("year", number_cell(F.col("year"))),
        ("month", number_cell(F.col("month"))),
    ]
    failing = F.array_compact(
        F.array(*[F.when(F.col(name).isNotNull() & typed.isNull(), F.lit(name)) for name, typed in checks])
    )
    return (
        cells.select("source_file", "row_num", "raw_id", failing.alias("bad_columns"))
        .where(F.size("bad_columns") > 0)
    )
