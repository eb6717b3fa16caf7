"""Post archives: folders of JSON-lines objects at any depth.

Objects whose name ends in the suffix (``.json``) count at any depth, names
beginning with ``_`` or ``.`` included.  The archive is listed and read with
Arrow's file system layer inside tasks; Spark's own listing would hide such
names and lists one folder at a time on the driver.

Objects are read in ranges of at most ``RANGE_BYTES``, so a hot object is
spread over many tasks.  A line belongs to the range in which it starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyfeed.session import cut_lineage, ship_package

LISTING_SCHEMA = "path string, object_key string, size bigint"
LINES_SCHEMA = "object_key string, line_index bigint, line string"
RANGE_BYTES = 8 * 1024 * 1024
_LINE_BREAK = re.compile(rb"\r\n|\r|\n")
# Folders per core from which on tasks list whole trees.
FOLDERS_PER_CORE = 8


def _arrow_path(path: str) -> str:
    """A file's path as its Arrow file system takes it, without a scheme."""
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path.rpartition("://")[2]


def decoded_path(path: F.Column) -> F.Column:
    """A path or name from file metadata, in which Spark encodes spaces and other characters, as it was written."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def arrow_filesystem(root: str):
    """Arrow's file system for a folder, and the folder's path there.  ``s3a`` names the same stores as ``s3``."""
    from pyarrow import fs as pafs

    root = re.sub("^s3[an]://", "s3://", root)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if root.startswith("/"):
        return pafs.LocalFileSystem(), root.rstrip("/")
    filesystem, base = pafs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def list_objects(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """Every object under ``root`` whose name ends in ``suffix``: path, object_key, size.

    ``object_key`` is the path relative to ``root``.  The suffix test is
    case-sensitive and applies to the name only.
    """
    from pyarrow import fs as pafs

    ship_package(spark)
    cores = spark.sparkContext.defaultParallelism
    _, base = arrow_filesystem(root)

    def walk(entries: DataFrame, recursive: bool) -> DataFrame:
        """What lies in each of the folders: matching objects and, unless ``recursive``, folders."""

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyarrow import fs

            filesystem, _ = arrow_filesystem(root)
            for batch in batches:
                found = []
                for folder in batch["path"]:
                    for info in filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive)):
                        is_dir = info.type == fs.FileType.Directory
                        if is_dir and not recursive or info.type == fs.FileType.File and info.base_name.endswith(suffix):
                            found.append((info.path, info.path[len(base) + 1 :], None if is_dir else info.size))
                yield pd.DataFrame(found, columns=["path", "object_key", "size"]).astype({"size": "Int64"})

        return entries.mapInPandas(look, LISTING_SCHEMA)

    folders, objects = spark.createDataFrame([(base,)], "path string"), None
    known = 1
    # Narrow trees are opened level by level, until there are enough folders for all cores.
    while 0 < known < cores * FOLDERS_PER_CORE:
        level = cut_lineage(walk(folders.repartition(min(known, 2 * cores), "path"), recursive=False))
        here = level.where(F.col("size").isNotNull())
        objects = here if objects is None else objects.unionByName(here)
        folders = level.where(F.col("size").isNull()).select("path")
        known = folders.count()
    if known:
        deeper = walk(folders.repartition(2 * cores, "path"), recursive=True)
        objects = deeper if objects is None else objects.unionByName(deeper)
    return objects


def _line_starts(handle, size: int, start: int, end: int) -> Iterator[bytes]:
    """The lines of an object that start in ``[start, end)``, without their line breaks."""
    at = max(start - 1, 0)
    handle.seek(at)
    data = handle.read(end - at)

    def more() -> bytes:
        return handle.read(1 << 16)

    def line_break(search_from: int):
        """The next line break, reading on until it is whole."""
        nonlocal data
        while True:
            found = _LINE_BREAK.search(data, search_from)
            if found and (found.end() < len(data) or found.group() != b"\r"):
                return found
            further = more()
            if not further:
                return found
            search_from = max(search_from, found.start() if found else len(data) - 1)
            data += further

    place = 0
    if start:
        # A line that began earlier belongs to the range before, even if it ends just here.
        found = line_break(0)
        place = found.end() if found else len(data)
    while at + place < min(end, size):
        found = line_break(place)
        yield data[place : found.start() if found else len(data)]
        place = found.end() if found else len(data)


def read_lines(
    spark: SparkSession,
    root: str,
    suffix: str = ".json",
    listing: DataFrame | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Every line of every matching object: object_key, line_index (0-based), line.

    Lines are returned as stored: no trimming, no escape decoding, empty and
    broken lines included.  Objects of several ranges are read twice: first
    their lines are counted, so that each range knows the index of its first.
    """
    if listing is None:
        listing = cut_lineage(list_objects(spark, root, suffix))
    ship_package(spark)
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = listing.select("path", "object_key", "size", F.explode(starts).alias("start"))
    tasks = spark.sparkContext.defaultParallelism * 2

    def lines_of(row) -> Iterator[bytes]:
        filesystem, _ = arrow_filesystem(root)
        with filesystem.open_input_file(_arrow_path(row.path)) as handle:
            yield from _line_starts(handle, row.size, row.start, min(row.start + range_bytes, row.size))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(lines=[sum(1 for _ in lines_of(row)) for row in batch.itertuples()])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                for i, line in enumerate(lines_of(row), row.first):
                    rows.append((row.object_key, i, line.decode("utf-8", errors="replace")))
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=["object_key", "line_index", "line"])
                        rows = []
            yield pd.DataFrame(rows, columns=["object_key", "line_index", "line"])

    schema = "path string, object_key string, size bigint, start bigint"
    several = F.col("size") > range_bytes
    counted = ranges.where(several).repartition(tasks, "path", "start").mapInPandas(count, f"{schema}, lines bigint")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    long = counted.withColumn("first", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    placed = ranges.where(~several).withColumn("first", F.lit(0).cast("bigint")).unionByName(long)
    return placed.repartition(tasks, "path", "start").mapInPandas(read, LINES_SCHEMA)


def object_line_counts(spark: SparkSession, root: str, suffix: str = ".json") -> DataFrame:
    """Every matching object with the number of lines it holds."""
    listing = cut_lineage(list_objects(spark, root, suffix))
    counts = read_lines(spark, root, suffix, listing).groupBy("object_key").agg(F.count("*").alias("line_count"))
    return listing.join(counts, "object_key", "left").select(
        "object_key", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )
