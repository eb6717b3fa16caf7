"""Tagging: earliest exact occurrence, ties to the earlier phrase."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storyfeed.functions.tagging import all_phrases, first_of_many, first_phrase, regex_first_match
from storyfeed.sources.topics import read_story_phrases

DEFAULT = [
    "2019 harbor council election", "crane collapses at pier", "N.W.-Valdora corridor",
    "evacuees of the Tarnmoor Flood", "Tarnmoor Flood", "Anglo-Veltran", "12th Governor", "Mayor Quill's",
]

# (text, default tag, literal-regex tag); None marks a row keep_tagged drops.
CASES = [
    ("the Tarnmoor Flood", "Tarnmoor Flood", "Tarnmoor Flood"),
    ("evacuees of the Tarnmoor Flood", "evacuees of the Tarnmoor Flood", "evacuees of the Tarnmoor Flood"),
    ("Evacuees of the Tarnmoor Flood", "Tarnmoor Flood", "Tarnmoor Flood"),
    ("12th Governor on the 2019 harbor council election", "12th Governor", "12th Governor"),
    ("NxWx-Valdora corridor and Tarnmoor Flood", "Tarnmoor Flood", "NxWx-Valdora corridor"),
    ("at the N.W.-Valdora corridor", "N.W.-Valdora corridor", "N.W.-Valdora corridor"),
    ("Anglo-Veltrans", "Anglo-Veltran", "Anglo-Veltran"),
    ("the 112th Governorship", "12th Governor", "12th Governor"),
    ("tarnmoor flood", "", ""),
    ("Mayor Quill’s", "", ""),
    ("Tarnmoor Flood", "", ""),
    ("", "", ""),
    (None, None, None),
]


def test_tagging_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "text string")
    out = df.select(
        first_phrase(F.col("text"), DEFAULT).alias("k"), regex_first_match(F.col("text"), DEFAULT).alias("c")
    ).collect()
    assert [r.k for r in out] == [d for _, d, _ in CASES]
    assert [r.c for r in out] == [c for _, _, c in CASES]


def brute_force(text, phrases):
    if text is None:
        return None
    best = None
    for slot, p in enumerate(phrases):
        pos = text.find(p)
        if pos >= 0 and (best is None or (pos, slot) < best[0]):
            best = ((pos, slot), p)
    return "" if best is None else best[1]


WORDS = ["Tarnmoor", "Flood", "the", "evacuees", "of", "12th", "Governor", "x", " ", "Quill's", "Mayor"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1, max_size=20))
def test_first_phrase_equals_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.k for r in df.select(first_phrase(F.col("text"), DEFAULT).alias("k")).collect()]
    assert got == [brute_force(t, DEFAULT) for t in texts]


def test_long_phrase_lists_give_the_same_answer(spark):
    # A made-up long phrase list.
    phrases = [f"word{i:03d}" for i in range(100)] + DEFAULT
    texts = ["a word050 then word007", "Tarnmoor Flood word099", "nothing here", None, "evacuees of the Tarnmoor Flood"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.k for r in df.select(first_phrase(F.col("text"), phrases).alias("k")).collect()]
    assert got == [brute_force(t, phrases) for t in texts]


def test_all_phrases_lists_every_phrase_in_order(spark):
    df = spark.createDataFrame([("Tarnmoor Flood and evacuees of the Tarnmoor Flood, 12th Governor",), ("none",)], "t string")
    got = [r.k for r in df.select(all_phrases(F.col("t"), DEFAULT).alias("k")).collect()]
    assert got == [["evacuees of the Tarnmoor Flood", "Tarnmoor Flood", "12th Governor"], []]


def test_thousands_of_phrases(spark):
    # Made-up phrases of few letters, so that many overlap or begin alike, and texts full of them.
    make = random.Random(8)
    letters = ["a", "b", "c", ".", " ", "(", "é", "😀"]
    phrases = list(dict.fromkeys("".join(make.choices(letters, k=make.randrange(4, 9))) for _ in range(10000)))
    texts = ["".join(make.choices(letters, k=make.randrange(60))) for _ in range(500)] + ["", None]

    def first(text):
        found = [(text.index(p), i, p) for i, p in enumerate(phrases) if p in text]
        return min(found)[2] if found else ""

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", first_phrase(F.col("t"), phrases).alias("k")).collect()
    assert len(phrases) > 9000 and [r.k for r in rows] == [t if t is None else first(t) for t in texts]


def test_few_and_many_phrases_agree(spark, tables_dir):
    phrases = read_story_phrases(spark, f"{tables_dir}/story_topics.parquet").all
    text = F.col("content")
    differ = spark.read.parquet(f"{tables_dir}/item_store.parquet").where(~first_phrase(text, phrases).eqNullSafe(first_of_many(text, phrases)))
    assert differ.count() == 0
