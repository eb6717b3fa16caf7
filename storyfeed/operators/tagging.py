"""Period filter, story tagging and the tagged-row filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.functions.once import compute_once
from storyfeed.functions.tagging import first_phrase, is_one_of, regex_first_match


def filter_period(news: DataFrame, year: int = 2017, months: Sequence[int] = (1, 2), compat: bool = False) -> DataFrame:
    """Articles whose year and month fields fall in the period.

    The date field is not consulted and null year or month drops the row.
    ``compat=True`` applies the text test of a legacy consumer: the
    year's text must contain the year and the month's text any of the months,
    so (1, 2) also admits 10, 11 and 12.
    """
    year_col, month_col = F.col("year"), F.col("month")
    if compat:
        month_test = None
        for m in months:
            t = month_col.cast("string").rlike(str(m))
            month_test = t if month_test is None else month_test | t
        return news.where(year_col.cast("string").rlike(str(year)) & month_test)
    return news.where((year_col == F.lit(float(year))) & month_col.isin([float(m) for m in months]))


def tag(df: DataFrame, text_col: str, phrases: Sequence[str], compat: bool = False) -> DataFrame:
    """Add ``keyword``: the story phrase that occurs first in ``text_col``.

    ``compat=True`` instead joins the phrases into one unescaped regular
    expression and takes the text of the leftmost match.
    """
    text = F.col(text_col)
    keyword = regex_first_match(text, phrases) if compat else first_phrase(text, phrases)
    return compute_once(df.drop("keyword"), keyword=keyword)


def keep_tagged(df: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Rows whose keyword is exactly one of the phrases; '' and null are dropped."""
    return df.where(is_one_of(F.col("keyword"), phrases))
