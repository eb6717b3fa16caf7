"""Quality rules: a table of thresholds compiled into one projection.

A text is measured once (words, symbols, stop words, repeated lines and
passages) and every rule of the table becomes one comparison on a ratio of
those measures.  All of it is built from Spark's own functions, so it runs in
the scan's stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "with", "as", "be", "by", "this", "are",
    "der", "die", "und", "das", "ist", "nicht", "ein", "eine", "von", "zu", "mit", "den", "auf", "für",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "est", "que", "dans", "qui", "pour", "par", "sur",
    "el", "los", "las", "en", "y", "que", "del", "se", "por", "con", "una", "su", "es", "al",
)


@dataclass(frozen=True)
class Rule:
    """``numerator / denominator`` must lie between ``least`` and ``most``, in texts of ``from_words`` words or more."""

    name: str
    numerator: str
    denominator: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("too_few_words", "n_words", least=10),
    Rule("repeated_passages", "n_repeat_words", "n_words", most=0.2),
    Rule("word_length", "word_chars", "n_words", least=2.0, most=15.0),
    Rule("symbols", "n_symbols", "n_words", most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", least=0.01, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.35),
)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice."""

    def covered(positions: Column) -> Column:
        gaps = F.transform(positions, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(ranked: Column) -> Column:
        same = F.transform(
            ranked,
            lambda x, k: F.when(
                (F.get(ranked, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(ranked, k - 1)["h"] == x["h"])), x["at"]
            ),
        )
        return _once(F.array_sort(F.array_compact(same)), covered)

    def by_window(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, F.lit(0).cast("long")).otherwise(_once(F.sort_array(placed), repeats))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - WINDOW + 1)
        return F.transform(starts, lambda h, k: F.xxhash64(h, *[F.get(hashes, k + i) for i in range(1, WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(_once(_once(hashes, windows), by_window))


def _measures(text: Column) -> Column:
    def of_lines(lines: Column) -> list[Column]:
        return [F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")]

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(_SPACES))) > 0)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            _once(lines, lambda x: F.struct(*of_lines(x))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    stripped = F.trim(text, F.lit(_SPACES))
    words = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _SPACE))
    return _once(words, of_words)


def _fails(rule: Rule, m: Column) -> Column:
    value = m[rule.numerator].cast("double")
    if rule.denominator:
        value = value / F.greatest(m[rule.denominator], F.lit(1))
    checks = [value < rule.least] if rule.least is not None else []
    checks += [value > rule.most] if rule.most is not None else []
    failed = checks[0] | checks[1] if len(checks) == 2 else checks[0]
    return failed & (m["n_words"] >= rule.from_words) if rule.from_words else failed


def measure(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """One struct per text: its measures and ``failed``, the names of the rules that it breaks.

    Words are runs of characters other than space and ``\\t``-``\\r``.  A null
    text counts as empty; an empty one has no words and breaks every rule that
    asks for a least value.
    """

    counts = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")

    def flat(m: Column) -> Column:
        lines = [m["lines"][f].alias(f) for f in ("n_lines", "n_dup_lines")]
        return F.struct(*[m[f].alias(f) for f in counts], *lines)

    def judged(m: Column) -> Column:
        failed = F.array_compact(F.array(*[F.when(_fails(rule, m), F.lit(rule.name)) for rule in rules]))
        return F.struct(*[m[f].alias(f) for f in (*counts, "n_lines", "n_dup_lines")], failed.alias("failed"))

    return _once(_once(_measures(F.coalesce(text, F.lit(""))), flat), judged)


def judge(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, name: str = "quality") -> DataFrame:
    """``docs`` with the struct of :func:`measure` as column ``name``, which replaces a column of that name."""
    return docs.withColumn(name, measure(F.col(text_col), rules))


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, with their columns unchanged."""
    return docs.where(F.size(measure(F.col(text_col), rules)["failed"]) == 0)
