"""Tagging text with story phrases.

A row gets at most one keyword: the phrase whose exact occurrence starts
earliest in the text, equal starts going to the phrase listed first.
Matching is case-sensitive, character-exact and ignores word boundaries.
No match gives '' and null text gives null.

A short phrase list compiles to one ``instr`` per phrase.  A long one, with
thousands of synonyms, compiles to one pattern that shares the beginnings of
phrases, so a text is read once however many there are.  Both stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F


# Phrases that are searched for one by one.
MOST_SEARCHES = 64


def _check(phrases: Sequence[str]) -> list[str]:
    phrases = list(phrases)
    if not phrases:
        raise ValueError("the phrase list is empty")
    if any(p is None or p == "" for p in phrases):
        raise ValueError("an empty phrase would match every text at its start")
    return phrases


def first_phrase(text: Column, phrases: Sequence[str]) -> Column:
    """The phrase that occurs first in ``text`` (ties to the earlier phrase)."""
    phrases = _check(phrases)
    return first_of_many(text, phrases) if len(phrases) > MOST_SEARCHES else _first_of_few(text, phrases)


def first_of_many(text: Column, phrases: Sequence[str]) -> Column:
    """:func:`first_phrase` by one pattern for all phrases.

    The pattern finds the leftmost phrase, and the longest one there.  Other
    phrases that start at the same place are beginnings of it, so which of
    them is listed first is known beforehand.
    """
    place = {phrase: i for i, phrase in reversed(list(enumerate(phrases)))}
    winners = {}
    for phrase in place:
        first = min((phrase[:k] for k in range(1, len(phrase) + 1) if phrase[:k] in place), key=place.__getitem__)
        if first != phrase:
            winners[phrase] = first
    longest = F.regexp_extract(text, shared_pattern(place), 0)
    if not winners:
        return longest
    pairs = F.map_from_arrays(F.array(*map(F.lit, winners)), F.array(*map(F.lit, winners.values())))
    return F.when(longest == "", longest).otherwise(F.coalesce(F.try_element_at(pairs, longest), longest))


def shared_pattern(phrases: Iterable[str]) -> str:
    """A regular expression for the longest of ``phrases`` at a place, in which common beginnings occur once."""

    def rest(sorted_phrases: list[str], at: int) -> str:
        ends = len(sorted_phrases[0]) == at
        branches = []
        for letter, own in groupby(sorted_phrases[ends:], key=lambda phrase: phrase[at]):
            own = list(own)
            shared = len(commonprefix([own[0], own[-1]]))
            branches.append("".join(f"\\x{{{ord(c):x}}}" for c in own[0][at:shared]) + rest(own, shared))
        if not branches:
            return ""
        return f"(?:{'|'.join(branches)}){'?' if ends else ''}"

    return rest(sorted(set(phrases)), 0)


def _first_of_few(text: Column, phrases: Sequence[str]) -> Column:
    n = len(phrases)
    # Rank every match by (start, list position) packed into one long.
    ranks = [
        F.when(F.instr(text, p) > 0, F.instr(text, p).cast("long") * n + i) for i, p in enumerate(phrases)
    ]
    best = F.least(*ranks) if n > 1 else ranks[0]
    chosen = F.element_at(F.array(*[F.lit(p) for p in phrases]), (best % n + 1).cast("int"))
    return F.when(text.isNull(), F.lit(None).cast("string")).when(best.isNull(), F.lit("")).otherwise(chosen)


def regex_first_match(text: Column, phrases: Sequence[str]) -> Column:
    """The text of the leftmost match of the phrases joined into one regular
    expression without escaping, as a consumer that builds ``'|'.join(topics)``
    does: '.' matches any character, so the match may not be a phrase."""
    return F.regexp_extract(text, "|".join(_check(phrases)), 0)


def all_phrases(text: Column, phrases: Sequence[str]) -> Column:
    """Every phrase that occurs anywhere in the text, in list order, no repeats."""
    phrases = _check(phrases)
    return F.array_distinct(F.array_compact(F.array(*[F.when(F.instr(text, p) > 0, F.lit(p)) for p in phrases])))


def is_one_of(keyword: Column, phrases: Sequence[str]) -> Column:
    """True when the keyword equals one of the phrases exactly."""
    return keyword.isin(list(phrases))
