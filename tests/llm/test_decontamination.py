"""Benchmark passages in documents, against a search for every window at every word."""

import hashlib
import random
import re

from storyfeed.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text):
    own = words(text)
    return [own[k : k + 10] for k in range(max(len(own) - 9, 1))] if own else []


def leaks(text, items):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        for window in windows(item):
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item_id)
    return len(own), hit, sorted(str(i) for i in ids if i is not None)


def test_every_shared_window_is_found(spark):
    # Made-up texts of very few different words, so that passages of any length are shared and repeat.
    make = random.Random(1)

    def text(n):
        return " ".join(make.choice("ab") if make.random() < 0.8 else make.choice(["C", "d-", "É", "x9"]) for _ in range(n))

    items = [(k, text(make.choice([1, 3, 5, 9, 10, 11, 14, 30]))) for k in range(6, 14)]
    items += [(1, None), (2, "..."), (None, "a b a b a b a b a b a b"), (3, "na " * 30), (3, "other words")]
    docs = [(k, text(make.choice([0, 2, 9, 10, 40, 120]))) for k in range(60)]
    docs += [(99, None), (100, "na " * 5000), (None, f"x {items[4][1]}! y"), (5, "an id again"), (5, "an id again")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(table, bench).withColumn("n_hit", decontamination.words_hit()).collect()
    assert len(found) == len(docs)
    expected = {(i, *map(str, leaks(t, items))) for i, t in docs}
    assert {(r.doc_id, str(r.n_words), str({p for s in r.spans for p in range(s.start, s.end)}), str(r.item_ids)) for r in found} == expected
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))
    assert sum(r.n_hit for r in found) == sum(len(leaks(t, items)[1]) for _, t in docs)
    assert decontamination.find_leaks(table.limit(0), bench).count() == 0
    assert {r.n_words > 0 and len(r.spans) for r in decontamination.find_leaks(table, bench.limit(0)).collect()} <= {0, False}


def test_leaks_of_a_whole_table(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    at = {}
    for item_id, text in items:
        for window in windows(text):
            at.setdefault(tuple(window), set()).add(item_id)
    assert min(len(w) for w in at) == 10
    expected = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        own = words(r.text)
        starts = [k for k in range(len(own) - 9) if tuple(own[k : k + 10]) in at]
        ids = sorted({str(i) for k in starts for i in at[tuple(own[k : k + 10])]})
        expected[r.doc_id] = (len(own), len({k + d for k in starts for d in range(10)}), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(starts))
    assert any(e[-1] for e in expected.values())
    for most_sent in (decontamination.MOST_SENT, 0):  # by broadcast, then by shuffle
        monkeypatch.setattr(decontamination, "MOST_SENT", most_sent)
        found = queries.benchmark_leaks(spark, folder).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == expected
