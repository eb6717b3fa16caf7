"""The story phrase list.

A phrase list is configuration: the default list is the ordered set of
phrases a consumer tags with.  It is read from a small table and handed to
the column expressions as literals, the way a consumer hard-codes its list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoryPhrases:
    """Phrases of the story table, in slot order."""

    rows: tuple[tuple[int, str, str, bool, bool], ...]

    @property
    def default(self) -> list[str]:
        """The default topic list: phrases marked default, by slot."""
        return [phrase for _, phrase, _, is_default, _ in self.rows if is_default]

    @property
    def menu(self) -> list[str]:
        """Phrases the lookup menu offers."""
        return [phrase for _, phrase, _, _, in_menu in self.rows if in_menu]

    @property
    def all(self) -> list[str]:
        """Every current phrase, default or not."""
        return [phrase for _, phrase, _, _, _ in self.rows]

    def of_story(self, story: str) -> list[tuple[int, str]]:
        """(slot, phrase) of every phrase of one story, synonyms included."""
        return [(slot, phrase) for slot, phrase, s, _, _ in self.rows if s == story]


def read_story_phrases(spark: SparkSession, path: str) -> StoryPhrases:
    """Load the story phrase table (slot, phrase, story, is_default, in_menu)."""
    df = spark.read.parquet(path).select("slot", "phrase", "story", "is_default", "in_menu").orderBy("slot")
    return StoryPhrases(tuple((int(r.slot), r.phrase, r.story, bool(r.is_default), bool(r.in_menu)) for r in df.collect()))
