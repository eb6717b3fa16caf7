"""The objects of a post archive as a stream: each one once, when it has arrived.

Spark's file stream doesn't see names that start with ``_`` or ``.``.  This
source lists the archive once per trigger and keeps a ledger of what it has
found: numbered files, one for each trigger that found anything.  An offset is
the number of the last file, so a replayed batch gets the same objects again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from storyfeed.sources.archive import LISTING_SCHEMA, arrow_filesystem

OBJECTS_PER_PARTITION = 10_000


class ArchiveObjects(DataSource):
    """Stream source ``archive_objects`` with the options ``root``, ``suffix`` and ``ledger``, a folder of its own."""

    @classmethod
    def name(cls) -> str:
        return "archive_objects"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ObjectReader(self.options["root"], self.options.get("suffix", ".json"), self.options["ledger"])


class ObjectReader(DataSourceStreamReader):
    def __init__(self, root: str, suffix: str, ledger: str):
        self.root, self.suffix, self.ledger = root, suffix, ledger
        self.seen: set[str] | None = None
        self.last = 0

    def _numbers(self) -> list[int]:
        from pyarrow import fs

        filesystem, base = arrow_filesystem(self.ledger)
        filesystem.create_dir(base, recursive=True)
        names = [i.base_name for i in filesystem.get_file_info(fs.FileSelector(base))]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def _entries(self, number: int) -> list[list]:
        filesystem, base = arrow_filesystem(self.ledger)
        with filesystem.open_input_stream(f"{base}/{number}.json") as file:
            return json.loads(file.read())

    def initialOffset(self) -> dict:
        return {"ledger": 0}

    def latestOffset(self) -> dict:
        from pyarrow import fs

        if self.seen is None:
            numbers = self._numbers()
            self.seen = {key for number in numbers for _, key, _ in self._entries(number)}
            self.last = max(numbers, default=0)
        filesystem, base = arrow_filesystem(self.root)
        arrived = []
        for info in filesystem.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True)):
            key = info.path[len(base) + 1 :]
            if info.type == fs.FileType.File and info.base_name.endswith(self.suffix) and key not in self.seen:
                arrived.append((info.path, key, info.size))
        if arrived:
            filesystem, base = arrow_filesystem(self.ledger)
            with filesystem.open_output_stream(f"{base}/{self.last + 1}.json") as file:
                file.write(json.dumps(arrived).encode())
            self.last += 1
            self.seen.update(key for _, key, _ in arrived)
        return {"ledger": self.last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        found = [entry for number in range(start["ledger"] + 1, end["ledger"] + 1) for entry in self._entries(number)]
        return [InputPartition(found[k : k + OBJECTS_PER_PARTITION]) for k in range(0, len(found), OBJECTS_PER_PARTITION)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        yield from map(tuple, partition.value)
