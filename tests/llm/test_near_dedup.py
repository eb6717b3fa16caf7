"""Near duplicates against all pairs, and the parts that find them."""

import random
import re

import numpy as np

from storyfeed.llm import near_dedup
from storyfeed.llm.components import connected_components
from storyfeed.llm.near_dedup import drop_near_duplicates, near_duplicates, signatures


def brute_force(rows):
    sets, smallest = {}, {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        smallest[doc_id] = doc_id
    before = None
    while before != smallest:
        before = dict(smallest)
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {(i, len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}


def test_classes_match_all_pairs(spark):
    make = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    rows = [(100, None), (101, ""), (102, " \n\t"), (103, "Two words"), (104, "two\nWORDS"), (105, "One"), (106, "la " * 3000)]
    for base in range(6):
        text = make.choices(words, k=60)
        for copy in range(5):
            rows.append((10 * base + copy, " ".join(text)))
            text = [w if make.random() > 0.02 else make.choice(words) for w in text]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_large_families_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 12)
    make = random.Random(3)
    words = [f"w{i}" for i in range(500)]

    def change(text, n):
        return [make.choice(words) if k in at else w for at in [make.sample(range(len(text)), n)] for k, w in enumerate(text)]

    first, text = make.choices(words, k=90), make.choices(words, k=90)
    rows = [(k, " ".join(change(first, 1))) for k in range(80)]  # all near the same text
    for k in range(100, 170):  # each near the one before, the last far from the first
        rows.append((k, " ".join(text)))
        text = change(text, 1 + k % 3)
    expected = brute_force(rows)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected
    assert 2 <= len({r[2] for r in expected}) < 40


def test_repeated_rows_and_rows_without_id(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, 0, True), (0, 1, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 1, 3]
    named = drop_near_duplicates(docs.selectExpr("*", "'mine' as _text_key", "'too' as _TEXT_KEY_"))
    assert {tuple(r)[2:] for r in named.collect()} == {("mine", "too")}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    first, other = " ".join(f"a{k}" for k in range(40)), " ".join(f"b{k}" for k in range(40))
    rows = [(1, first), (1, other), (1, f"{other} more"), (2, f"{first} more"), (3, "c d e f g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 3)]
    left = [r.text for r in drop_near_duplicates(docs).collect()]
    assert len(left) == 3 and {first, "c d e f g h"} < set(left)
    rows = [(5, first), (5, other), (7, f"{first} more"), (4, f"{other} more")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(4, 4, True), (5, 4, False), (5, 5, True), (7, 5, False)]


def test_signatures_estimate_similarity():
    numbers = np.random.default_rng(1).integers(0, 1 << 63, 1500).astype(np.uint64)
    first, second = signatures([numbers[:1000], numbers[500:]], 2000)
    assert abs((first == second).mean() - 500 / 1500) < 0.05


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(30)] + [(500, k) for k in range(600, 700)] + [(699, 400), (8, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(31)} | {k: 400 for k in (400, 500, *range(600, 700))}
