"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters in order of
frequency; a word boundary counts as a letter at either end of an n-gram.  A
text belongs to the language whose profile orders its own most frequent
n-grams most alike: every n-gram adds the number of places between its two
ranks, or the profile's length if the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyfeed.llm.storage import prepare_text_tasks

PROFILE_LENGTH = 300
UNKNOWN = "und"

# N-grams by language, most frequent first.
Profiles = dict[str, list[int]]


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, 0 for what isn't a letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, each packed into one number, and their counts."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    c = np.zeros(len(points) + 2, np.int64)
    c[1:-1] = _letters()[points]
    pairs = c[:-1] << 21 | c[1:]
    triples = pairs[:-1] << 21 | c[2:]
    # A letter alone, two neighbours of which one is a letter, three around a letter.  The sign tells a pair or a
    # single letter from three places that begin with a boundary.
    found = [-(c[c > 0] << 42), -pairs[pairs > 0], triples[c[1:-1] > 0]]
    return np.unique(np.concatenate(found), return_counts=True)


def _top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            by_language.setdefault(language, []).append(ngrams(text.as_py()))
        for language, found in by_language.items():
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"]
            )


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Profiles:
    """One profile per language, from all rows of ``docs`` that have a language and a text.

    Only the profiles themselves, 300 n-grams per language, come to the driver.
    """
    prepare_text_tasks(docs.sparkSession)
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_LENGTH).collect()
    profiles: Profiles = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Classifier:
    """Compares texts with a fixed set of profiles."""

    def __init__(self, profiles: Profiles):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1)
        for k, language in enumerate(self.languages):
            self.ranks[k, np.searchsorted(self.grams, profiles[language])] = np.arange(len(profiles[language]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (the same order)."""
        own = _top(*ngrams(text)) if text else np.zeros(0, np.int64)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, at]
        places = np.where(ranks < 0, PROFILE_LENGTH, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(places.argmin())
        return self.languages[best], 1 - float(places[best]) / (PROFILE_LENGTH * len(own))


def language(text: Column, profiles: Profiles) -> Column:
    """A struct ``(lang, score)`` for every text; ``und`` and 0 if it's null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        classifier = Classifier(profiles)
        return pd.DataFrame([classifier(t) for t in texts], columns=["lang", "score"])

    return identify(text)


def identify_languages(
    docs: DataFrame, profiles: Profiles, text_col: str = "text", name: str = "language"
) -> DataFrame:
    """``docs`` with the struct of :func:`language` as column ``name``, which replaces a column of that name."""
    prepare_text_tasks(docs.sparkSession)
    return docs.withColumn(name, language(F.col(text_col), profiles))


def held_out(id_column: Column) -> Column:
    """A fixed quarter of all documents, by their id, that learning leaves aside for measuring accuracy."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, least: float = 0.3, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text resembles a language that their own labels teach, columns unchanged.

    Goes: text without letters, and text whose nearest language scores under
    ``least``.  If no row has a label, there is nothing to compare with, and
    all text with letters stays.
    """
    profiles = learn_profiles(docs, lang_col, text_col)
    if not profiles:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    prepare_text_tasks(docs.sparkSession)
    return docs.where(language(F.col(text_col), profiles)["score"] >= least)
