"""Typing text cells read from article CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storyfeed.functions.json import iso_day

# Cell texts that data-frame libraries read as a missing value; an article
# CSV file uses them for empty cells.
MISSING_MARKERS = ("", "N/A", "NA", "n/a", "null", "NULL", "NaN", "nan")

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def missing_to_null(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Null for a cell that is absent or holds a missing-value marker."""
    return F.when(~cell.isin(list(markers)), cell)


def int32_cell(cell: Column) -> Column:
    """An id cell: digits only, within 32 bits, else null."""
    return F.when(cell.rlike(r"^[0-9]+\z"), cell.try_cast("int"))


def number_cell(cell: Column) -> Column:
    """A numeric cell such as 2017.0, else null."""
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))


def date_cell(cell: Column) -> Column:
    """A date cell written yyyy-MM-dd, else null."""
    return iso_day(cell)
