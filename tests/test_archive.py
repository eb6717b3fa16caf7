"""Post archives: listing at any depth, hidden names, line positions across splits."""

import os
import re

from pyspark.sql import functions as F

from storyfeed.sources import archive
from storyfeed.sources.archive import list_objects, read_lines


def write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_listing_and_lines(spark, scratch):
    root = f"{scratch}/archive"
    write(root, "day-1/2017/01/01/00/00.json", '{"id": 1}\n\n   \n{"id": 2}\n')
    write(root, "day-1/2017/01/01/00/_manifest.json", '{"id": 3}\nnull\n')
    write(root, "day-1/2017/01/01/00/01.json.tmp", '{"id": 4}\n')
    write(root, "day-1/notes.txt", "hello\n")
    write(root, "top.json", '{"id": 5}')
    keys = sorted(r.object_key for r in list_objects(spark, root).collect())
    assert keys == ["day-1/2017/01/01/00/00.json", "day-1/2017/01/01/00/_manifest.json", "top.json"]
    lines = sorted((r.object_key, r.line_index, r.line) for r in read_lines(spark, root).collect())
    split_path = sorted((r.object_key, r.line_index, r.line) for r in read_lines(spark, root, range_bytes=3).collect())
    assert split_path == lines
    assert lines == [
        ("day-1/2017/01/01/00/00.json", 0, '{"id": 1}'),
        ("day-1/2017/01/01/00/00.json", 1, ""),
        ("day-1/2017/01/01/00/00.json", 2, "   "),
        ("day-1/2017/01/01/00/00.json", 3, '{"id": 2}'),
        ("day-1/2017/01/01/00/_manifest.json", 0, '{"id": 3}'),
        ("day-1/2017/01/01/00/_manifest.json", 1, "null"),
        ("top.json", 0, '{"id": 5}'),
    ]


def test_lines_survive_any_cut(spark, scratch):
    root = f"{scratch}/archive"
    # Made-up objects with every kind of line break, empty lines and characters of several bytes.
    texts = {"a.json": "é\r\n\r\n\n\r😀x\ry\n\n", "_b.json": "\n", "c.json": "", "d.json": "no break", "e.json": "ab\r\ncd\r\n" * 9}
    for key, text in texts.items():
        with open(os.path.join(root, key) if os.path.isdir(root) else os.makedirs(root) or os.path.join(root, key), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    expected = []
    for key, text in texts.items():
        lines = re.split("\r\n|\r|\n", text)
        expected += [(key, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)]
    listing = list_objects(spark, root).cache()
    for size in (1, 2, 3, 5, 64):
        assert sorted(tuple(r) for r in read_lines(spark, root, listing=listing, range_bytes=size).collect()) == sorted(expected), size


def test_a_hot_object_is_read_by_many_tasks(spark, scratch):
    root = f"{scratch}/archive"
    write(root, "hot/_00.json", "".join(f'{{"id": {i}, "pad": "{"x" * 40}"}}\n' for i in range(20000)))
    lines = read_lines(spark, root, range_bytes=65536)
    found = lines.select(F.spark_partition_id().alias("p"), "line_index", F.get_json_object("line", "$.id").cast("long").alias("id")).collect()
    assert sorted(r.id for r in found) == list(range(20000)) and all(r.id == r.line_index for r in found)
    assert len({r.p for r in found}) > 3


def test_wide_and_deep_folders_are_listed_whole(spark, scratch, monkeypatch):
    root = f"{scratch}/archive"
    keys = [f"{a}/{b}/{c}.json" for a in range(4) for b in range(3) for c in range(2)] + ["0/x.json", "top.json"]
    for key in keys:
        write(root, key, "{}\n")
    for folders in (0.25, 1, 100):
        monkeypatch.setattr(archive, "FOLDERS_PER_CORE", folders)
        assert sorted(r.object_key for r in list_objects(spark, root).collect()) == sorted(keys)


def test_keys_with_spaces_read_alike(spark, scratch):
    root = f"{scratch}/an archive"
    write(root, "day 1/a b+c%.json", '{"id": 1}\n{"id": 2}\n')
    write(root, "day 1/_c d.json", '{"id": 3}\n')
    whole = sorted(tuple(r) for r in read_lines(spark, root).collect())
    assert sorted(tuple(r) for r in read_lines(spark, root, range_bytes=3).collect()) == whole
    assert [key for key, _, _ in whole] == ["day 1/_c d.json", "day 1/a b+c%.json", "day 1/a b+c%.json"]
