"""Operators that measure, score, classify, tokenize and mix texts, against plain Python."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from storyfeed.llm import language_id, lm_scoring, mixing, packing, quality_rules, queries, token_counts

WORD = r"[^\x20\x09-\x0D]+"
# Made-up texts with runs of blanks, unusual blanks, special strings, repeats and odd lengths.
ODD = [
    None, "", "   ", "\n \n x　y   z\x1cw", "a  b   c \n d\n\n  e\t\tf ", "x <|endoftext|>  y\n <|endoftext|>z", " lead\n",
    "don't  I'll 's, Word... WORD!", "la " * 20000, "one two three four five one two three four five six", "same line\nsame line\nother", "é́ ÀÉ ß ﬁ",
]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    odd = spark.createDataFrame([(-k - 1, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    made = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    return made.union(odd).withColumn("quality", F.lit("a column of the same name")).withColumn("n", F.lit(1))


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures(docs, texts):
    for r in quality_rules.judge(docs).select("doc_id", "quality.*").collect():
        text = texts[r.doc_id]
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        uses = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_language_of_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.join(labels, "doc_id").collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze"), (None, "x"), ("fr", None)], "lang string, text string")
    profiles = language_id.learn_profiles(known)
    classify = language_id.Classifier(profiles)
    assert sorted(profiles) == ["de", "en"] and classify("die Katze")[0] == "de"
    assert [classify(t) for t in (None, "", "12 ² !")] == [("und", 0.0)] * 3
    assert language_id.Classifier(language_id.learn_profiles(known.limit(0)))("text") == ("und", 0.0)


def test_languages_by_the_places_of_their_ngrams(spark, data_root):
    def grams(text):
        """Runs of up to three places with a letter in the middle, ordered as the profiles order ties."""
        c = [0, *(ord(x.lower()[0]) if x.isalpha() else 0 for x in text), 0]
        found = Counter(-(x << 42) for x in c if x)
        found.update(-(a << 21 | b) for a, b in zip(c, c[1:]) if a or b)
        found.update(a << 42 | b << 21 | d for a, b, d in zip(c, c[1:], c[2:]) if b)
        return found

    def top(counts):
        return sorted(counts, key=lambda g: (-counts[g], g))[:300]

    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    docs, counts = table.collect(), defaultdict(Counter)
    for r in docs:
        if r.text is not None and r.lang is not None and zlib.crc32(str(r.doc_id).encode()) % 4 != 2:
            counts[r.lang].update(grams(r.text))
    ranks = {lang: {g: k for k, g in enumerate(top(own))} for lang, own in counts.items()}
    found = {r.doc_id: r for r in queries.document_languages(spark, f"{data_root}/sf0.001").collect()}
    for r in docs:
        own = top(grams(r.text or ""))
        away = {lang: sum(abs(rank[g] - k) if g in rank else 300 for k, g in enumerate(own)) for lang, rank in ranks.items()}
        best = min(sorted(away), key=away.__getitem__) if own else "und"
        assert found[r.doc_id].lang_pred == best, r.doc_id
        assert math.isclose(found[r.doc_id].score, 1 - away[best] / (300 * len(own)) if own else 0.0, abs_tol=1e-9)


def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language_id.keep_identified(docs).collect()] == [1]
    labelled = docs.union(spark.createDataFrame([(4, "some more text", "en")], docs.schema))
    assert sorted(r.doc_id for r in language_id.keep_identified(labelled).collect()) == [1, 4]


def test_token_counts(docs, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = {tuple(r) for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert found == {(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert token_counts.count_tokens(docs.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_packed_pieces_hold_every_token_once(docs, texts):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack(packing.tokenize(docs, tokenizer("word_bpe_49k.json"))).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert zlib.crc32(b"".join(p.ids for p in own)) == zlib.crc32(ids) and own[0].doc_tokens == len(ids) // 4
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= packing.SEQUENCE_LENGTH
    assert sum(p.length for p in pieces) > 0.95 * packing.SEQUENCE_LENGTH * len(by_sequence)


def test_words_have_the_ids_that_the_tokenizer_gives_them():
    # Made-up strings of letters that change when lowered, marks, punctuation and control strings.
    make = random.Random(6)
    parts = ["İ", "ı", "ß", "Σ", "ﬁ", "K", "Å", "é", "\u0307", "\u0301", "a", "B", "zoo", "9", ".", ",", "!?", ";", "|", "-", " ", "\n", "\t", "</s>", "<s>", "[CLS]", "[SEP]", "漢", "😀"]
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        encode = packing.WordEncoder(f.read())
    for text in ["İ.", "x İ, y", *("".join(make.choices(parts, k=make.randrange(1, 9))) for _ in range(40000))]:
        assert encode(text) == encode._encode(text), repr(text)


def test_no_documents_give_no_sequences(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.tokenize(none, tokenizer("word_bpe_49k.json"))).count() == 0


def test_packed_sequences_can_be_read_as_tokens(spark, docs, texts):
    library, found = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), defaultdict(list)
    for p in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        assert len(p.ids) == 4 * p.length
        found[p.doc_id].append((p.start, p.ids))
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(part for _, part in sorted(found[doc_id])), "<u4")
        assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_checksums_are_those_of_the_packed_tokens(spark, data_root, monkeypatch):
    pack = packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces: pack(pieces).withColumn("ids", F.lit(b"other")))
    found = queries.packed_sequences(spark, f"{data_root}/sf0.001")
    assert {r.ids_crc32 for r in found.collect()} == {zlib.crc32(b"other")}


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    sizes = np.random.default_rng(3).integers(1, 101, 300)
    bins, _ = packing.first_fit_decreasing(sizes, 100)
    free = []
    for k in np.argsort(-sizes, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= sizes[k]), len(free))
        free += [100] * (at == len(free))
        free[at] -= sizes[k]
        assert bins[k] == at


def test_language_model_scores(docs, texts):
    words = {i: re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t)) for i, t in texts.items()}

    def count(ws):
        """Every run of one to three words, two marks before the text included."""
        marked = [None, None, *ws] if ws else []
        return Counter(tuple(marked[k : k + n]) for n in (1, 2, 3) for k in range(len(marked) - n + 1))

    everywhere = sum((count(ws) for ws in words.values()), Counter())
    total, orders = sum(map(len, words.values())), Counter()
    for r in lm_scoring.score(docs).collect():
        ws, own, expected = words[r.doc_id], count(words[r.doc_id]), 0.0
        n = {gram: everywhere[gram] - own[gram] for gram in own}
        n[None,] = n.get((None, None), 0)  # each text has one mark that a word follows
        for a, b, c in zip([None, None, *ws], [None, *ws], ws):
            order = 3 if n[a, b, c] else 2 if n[b, c] else 1
            orders[order] += 1
            expected += math.log(
                n[a, b, c] / n[a, b] if order == 3 else 0.4 * n[b, c] / n[b,] if order == 2 else 0.16 * max(n[c,], 1) / (total - len(ws)))
        assert r.n_words == len(ws) and math.isclose(r.log_score, expected, rel_tol=1e-9, abs_tol=1e-9)
    assert min(orders[k] for k in (1, 2, 3)) > 100
    assert lm_scoring.score(docs.limit(0)).count() == 0


def test_mix_is_cut_from_fair_queues(spark, monkeypatch):
    make = random.Random(9)
    rows = [(k, make.choice(["a", "b", "b", "b", None]), "w " * make.randrange(40)) for k in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    places = {r.doc_id: r for r in docs.select("doc_id", mixing.count_words(F.col("text")).alias("n"), F.xxhash64(F.lit(0), "doc_id", mixing.count_words(F.col("text"))).alias("place")).collect()}
    sizes = Counter()
    for doc_id, source, _ in rows:
        sizes[source] += places[doc_id].n
    targets = mixing.share_out(dict(sizes), mixing.cyclic_weights(list(sizes)), sum(sizes.values()))
    sends = []
    for source, size in sizes.items():
        sent = 0
        for _, doc_id in sorted((places[i].place, i) for i, s, _ in rows if s == source):
            sent += places[doc_id].n
            for again in range(min(3, int(targets[source] // size) + 1)):
                sends.append(((sent - places[doc_id].n / 2 + again * size) / targets[source], source is not None, source or "", doc_id))
    total, times = 0, Counter()
    for _, _, _, doc_id in sorted(sends):
        total += places[doc_id].n
        if total - places[doc_id].n / 2 <= sum(sizes.values()):
            times[doc_id] += 1
    assert {r.doc_id: r.times for r in mixing.mix(docs).collect()} == {i: times[i] for i, _, _ in rows}


def test_running_sums_in_pieces_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_PIECES", 3)
    df = spark.range(200).select("id", (F.col("id") % 2).alias("g"), F.floor(F.col("id") / 7).alias("piece"))
    found = mixing.running_sum(df, ["g"], "piece", ["id"], "id", "total").collect()
    assert {r.id: r.total for r in found} == {k: sum(range(k % 2, k + 1, 2)) for k in range(200)}


def test_mix_meets_its_targets(spark):
    rows = [(k, "big", "w " * (k % 7 + 1)) for k in range(900)] + [(1000 + k, "small", "w " * 4) for k in range(50)]
    rows += [(2000 + k, None, "w " * 3) for k in range(200)] + [(1, "big", "w w"), (5000, "none", None), (None, "big", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("times", F.lit("taken"))
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == len(rows) and mixed["times"].max() == 3
    for _, own in mixed.groupby("source", dropna=False):
        assert abs((own["size"] * own["times"]).sum() - own["target"].iloc[0]) <= 7
    assert abs((mixed["size"] * mixed["times"]).sum() - mixed["size"].sum()) <= 20
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == mixed["times"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shares_are_capped_and_shared_again():
    sizes, weights = {"a": 10, "b": 100, "c": 100, "d": 0}, {"a": 3.0, "b": 1.0, "c": 2.0, "d": 1.0}
    assert mixing.share_out(sizes, weights, 210) == {"a": 30.0, "b": 60.0, "c": 120.0, "d": 0.0}
