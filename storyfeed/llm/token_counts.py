"""Token counts of documents without tokenizing them.

A byte-level tokenizer never merges across the start of a word, or from a
letter into punctuation, so a text's count is the sum over its pre-tokens:
each space with the word after it, and the punctuation that ends the word.

1. All distinct pre-tokens of the corpus are gathered with their frequencies,
   and the tokenizer counts the pieces of each of them once.
2. The counts are joined to every document's pre-token frequencies and summed.
   The most frequent pre-tokens, a list of fixed length, are joined by
   broadcast; they'd otherwise be a hot key in the shuffled join, which takes
   all others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.frequent import most_frequent
from storyfeed.llm.storage import stored
from storyfeed.session import ship_package

# At most so many pre-tokens are joined by broadcast; about 10 MB.
FREQUENT = 300_000
# White space as tokenizers define it; Python's own class has four control characters more.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# As byte-level tokenizers split: the last blank of a run goes with the next word if it's a space.
_RUNS = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")

_MARKS = ".,;:!?|"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def special_strings(definition: str) -> re.Pattern | None:
    """Matches the strings that the tokenizer takes for one token wherever they stand."""
    found = [t.content for t in _tokenizer(definition).get_added_tokens_decoder().values()]
    return re.compile("(" + "|".join(map(re.escape, sorted(found, key=len, reverse=True))) + ")") if found else None


def pretokens(text: str, special: re.Pattern | None = None) -> Counter:
    """How often each pre-token occurs in a text."""
    counts: Counter = Counter()
    for section in special.split(text) if special and special.search(text) else [text]:
        first, *words = section.split(" ")
        if "" in words:  # runs of blanks
            counts.update(_RUNS.findall(section))
            continue
        for word, n in Counter(words).items():
            stem = word.rstrip(_MARKS)
            if stem != word and stem[-1:].isalnum():
                counts[word[len(stem) :]] += n
                word = stem
            counts[" " + word] += n
        if first:
            counts[first] += 1
    return counts


def _definition(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def count_pieces(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``(pretoken, n, pieces)`` for every distinct pre-token of all texts: its frequency and its number of tokens."""
    ship_package(docs.sparkSession)
    definition = _definition(docs, tokenizer_file)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = special_strings(definition.value)
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0):
                for pretoken, n in pretokens(text.as_py() or "", special).items():
                    counts[pretoken] += n
            found = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(found, ["pretoken", "n"])

    @F.pandas_udf("long")
    def pieces(words: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(definition.value)

        def count(word: str) -> int:
            if word.isascii() and word[1:].isalpha() and word[0] == " ":
                return len(tokenizer.model.tokenize("\u0120" + word[1:]))  # the model's sign for a space
            return len(tokenizer.encode(word, add_special_tokens=False).ids)

        return pd.Series([count(word) for word in words], dtype="int64")

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(distinct, "pretoken string, n long")
    return counts.groupBy("pretoken").agg(F.sum("n").alias("n")).withColumn("pieces", pieces("pretoken"))


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs``.

    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer.
    Counts are those of its library without begin, end or other added tokens.
    A null text counts as empty and has none.  Repeated rows stay apart.
    """
    vocabulary = stored(count_pieces(docs, tokenizer_file, text_col), "vocabulary")
    frequent = most_frequent(vocabulary, FREQUENT).select("pretoken", "pieces").toPandas()
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(dict(zip(frequent["pretoken"], frequent["pieces"].tolist())))
    definition = _definition(docs, tokenizer_file)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, special = known.value, special_strings(definition.value)
        for batch in batches:
            totals, bounds, rare, times = [], [0], [], []
            for text in batch.column(1):
                total = 0
                for pretoken, n in pretokens(text.as_py() or "", special).items():
                    if (count := pieces.get(pretoken)) is None:
                        rare.append(pretoken)
                        times.append(n)
                    else:
                        total += n * count
                totals.append(total)
                bounds.append(len(rare))
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            at = pa.array(bounds, pa.int32())
            others = [pa.ListArray.from_arrays(at, pa.array(rare, pa.string())), pa.ListArray.from_arrays(at, pa.array(times, pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(totals, pa.int64()), *others], ["doc_id", "n_bytes", "frequent", "others", "times"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    split = texts.mapInArrow(frequencies, "doc_id long, n_bytes long, frequent long, others array<string>, times array<long>")
    split = stored(split.withColumn("row", F.monotonically_increasing_id()), "pretokens")
    rare = split.select("row", F.inline(F.arrays_zip(F.col("others").alias("pretoken"), F.col("times").alias("times"))))
    sums = rare.join(vocabulary, "pretoken").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare"))
    total = F.col("frequent") + F.coalesce("rare", F.lit(0))
    return split.join(sums, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"))
