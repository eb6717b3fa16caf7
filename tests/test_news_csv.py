"""Article CSV folders: header binding, multi-line cells, missing markers."""

import os

from pyspark.sql import functions as F

from storyfeed.functions.cells import int32_cell, number_cell
from storyfeed.sources.news_csv import bad_cells, read_news_cells, scan_news

# Made-up article files.  The second file orders its columns differently
# and uses CRLF-free multi-line quoted cells, doubled quotes and a trailing
# backslash.
FILE_A = (
    ',id,title,publication,author,date,year,month,url,content\n'
    '0,11,"Hello, world",Pub A,N/A,2017-01-05,2017.0,1.0,,"line one\nline two, with ""quotes"" \\"\n'
    '1,12a,T2,Pub A,  BOTH SIDES  ,2017/01/05,2017.0,NaN,http://x.example,plain\n'
)
FILE_B = (
    ',title,id,content,publication,author,date,year,month,url\n'
    '0,Other,21,"tab\there\nand “curly”",Pub B,,2016-12-31,2016.0,12.0,null\n'
    '1,Other,2147483648,x,Pub B,NA,,,,\n'
)


def write_folder(path):
    os.makedirs(path)
    for name, text in (("articles_a.csv", FILE_A), ("articles_b.csv", FILE_B)):
        with open(os.path.join(path, name), "w", encoding="utf-8") as handle:
            handle.write(text)


def test_scan_binds_by_header_and_keeps_cells_whole(spark, scratch):
    folder = f"{scratch}/news"
    write_folder(folder)
    rows = {(r.source_file, r.row_num): r for r in scan_news(spark, folder).collect()}
    assert len(rows) == 4
    a0 = rows[("articles_a.csv", 0)]
    assert (a0.id, a0.title, a0.author, a0.url, str(a0.date), a0.year, a0.month) == (
        11, "Hello, world", None, None, "2017-01-05", 2017.0, 1.0)
    assert a0.content == 'line one\nline two, with "quotes" \\'
    a1 = rows[("articles_a.csv", 1)]
    assert (a1.id, a1.author, a1.date, a1.month) == (None, "  BOTH SIDES  ", None, None)
    b0 = rows[("articles_b.csv", 0)]
    assert (b0.id, b0.title, b0.publication, b0.author, b0.url) == (21, "Other", "Pub B", None, None)
    assert b0.content == "tab\there\nand “curly”"
    b1 = rows[("articles_b.csv", 1)]
    assert (b1.id, b1.author, b1.year) == (None, None, None)


def test_bad_cells_name_failing_columns(spark, scratch):
    folder = f"{scratch}/news"
    write_folder(folder)
    bad = {(r.source_file, r.row_num): (r.raw_id, r.bad_columns) for r in bad_cells(read_news_cells(spark, folder)).collect()}
    assert bad == {("articles_a.csv", 1): ("12a", ["id", "date"]), ("articles_b.csv", 1): ("2147483648", ["id"])}


def test_any_file_name_and_width(spark, scratch):
    os.makedirs(f"{scratch}/news")
    wide = ",".join(f"extra{i}" for i in range(80))
    for name in ("my outlet.csv", "a+b.csv", "50%.csv", "x[1].csv"):
        with open(f"{scratch}/news/{name}", "w", encoding="utf-8") as handle:
            handle.write(f",{wide},id,title\n0{',' * 81}7,T\n")
    rows = scan_news(spark, f"{scratch}/news")
    assert sorted((r.source_file, r.row_num, r.id, r.title) for r in rows.collect()) == [
        (name, 0, 7, "T") for name in ("50%.csv", "a+b.csv", "my outlet.csv", "x[1].csv")]
    assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()


def test_cells_must_be_numbers_throughout(spark):
    cells = spark.createDataFrame([("123\n",), ("2017d",), ("0x1p3",), ("NAN",), ("Infinity",), ("2017.0",)], "c string")
    typed = cells.select(int32_cell(F.col("c")), number_cell(F.col("c"))).collect()
    assert [tuple(r) for r in typed] == [(None, None)] * 5 + [(None, 2017.0)]


def test_empty_lines_before_the_header(spark, scratch):
    os.makedirs(f"{scratch}/news")
    for name, start in (("a.csv", "\n"), ("b.csv", "\r\n\r\n"), ("c.csv", "﻿"), ("empty.csv", "\n\n")):
        with open(f"{scratch}/news/{name}", "w", encoding="utf-8", newline="") as handle:
            text = start if name == "empty.csv" else f"{start},id,title\n0,7,T\n\n1,8,U\n"
            handle.write(text.replace("\r\n", "\n").replace("\n", "\r\n") if name == "b.csv" else text)
    rows = scan_news(spark, f"{scratch}/news").collect()
    assert sorted((r.source_file, r.row_num, r.id, r.title) for r in rows) == [
        (name, k, k + 7, "TU"[k]) for name in ("a.csv", "b.csv", "c.csv") for k in (0, 1)]
