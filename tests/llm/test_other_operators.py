"""Archives, search and chat formatting."""

import random
import tempfile

import numpy as np

from storyfeed.llm import chat_format, topk_search, warc


def test_pages_survive_the_archive(spark):
    # Made-up pages with equal, empty and null contents and bytes that look like record ends.
    pages = [(5, "http://a.example/x y", "same"), (3, None, "same"), (9, "u", "same"), (7, "u", None), (8, "u", ""), (4, "u\r\nWARC: 1", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "same")]
    folder = tempfile.mkdtemp(prefix="archives-")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = warc.normalize(warc.write_archives(table, f"{folder}/in"), f"{folder}/out")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in warc.read(index).collect()}
    for page_id, _, html in pages:
        body = (html or "").encode()
        to = {5: 3, 9: 3, 8: 7}.get(page_id)
        expected = ("response" if to is None else "revisit", to, len(body), warc.payload_digest(body), body if to is None else None)
        assert found[page_id] == expected
    assert warc.read(warc.normalize(warc.write_archives(table.limit(0), f"{folder}/none"), f"{folder}/none-out")).count() == 0


def test_pages_that_share_an_id_keep_their_contents(spark):
    # Made-up pages: id 5 has a copy of page 1, a copy of page 2 and a text of its own.
    pages = [(1, "u", "one"), (2, "u", "two"), (5, "u", "one"), (5, "u", "two"), (5, "u", "own")]
    folder = tempfile.mkdtemp(prefix="archives-")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/in")
    found = [(r.page_id, r.refers_to or 0, r.payload) for r in warc.read(warc.normalize(archives, f"{folder}/out")).collect()]
    assert sorted(found, key=lambda r: r[:2]) == [(1, 0, b"one"), (2, 0, b"two"), (5, 0, b"own"), (5, 1, None), (5, 2, None)]


def test_search_finds_the_exact_best(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-30, 30, (3000, 16))
    vectors[100:400] = vectors[100]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [None] * 16), (None, [50] * 16), (9003, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = topk_search.search(table, table.where("vec_id % 300 = 0"), k=7).toPandas()
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:7]
        assert own.sort_values("rank")["vec_id"].tolist() == order and own["score"].max() == scores[order[0]]
    assert found["query_id"].nunique() == 10
    assert topk_search.search(table.limit(0), table).count() == 0


def test_reading_stops_early_on_skewed_vectors():
    rng = np.random.default_rng(6)
    vectors = rng.integers(-2, 3, (4000, 8))
    vectors[rng.choice(4000, 60, replace=False)] += rng.integers(30, 90, (60, 8))  # a few long ones stand out
    ids = rng.permutation(4000)
    lists = topk_search.SortedLists(ids, vectors)
    queries = np.abs(rng.integers(1, 9, (20, 8)))
    for at, found, scores, depth in lists.search(ids[:20], queries, 10):
        every = vectors @ queries[at]
        order = [k for k in np.lexsort((ids, -every)) if ids[k] != ids[at]][:10]
        assert found.tolist() == ids[order].tolist() and scores.tolist() == every[order].tolist()
        assert depth == 250  # a sixteenth of each list
    # Values too large for short floating-point numbers, and fewer vectors than asked for.
    big = topk_search.SortedLists(np.arange(5), np.array([[1 << 24, 1], [1 << 24, 2], [3, 3], [-(1 << 24), 0], [0, 0]]))
    ((_, found, scores, _),) = big.search(np.array([9]), np.array([[1, 1]]), 20)
    assert found.tolist() == [1, 0, 2, 4, 3] and scores.tolist() == [(1 << 24) + 2, (1 << 24) + 1, 6, 0, -(1 << 24)]


def test_events_fold_into_final_messages():
    # A made-up chat: the second question is edited after its answer, which is then given anew.
    log = [
        (1, "start", "user", None), (1, "delta", None, "Hel"), (1, "delta", None, "lo"), (2, "start", "assistant", None), (2, "delta", None, "Hi"),
        (3, "start", "user", "Wht?"), (4, "start", "assistant", "Sorry?"), (3, "edit", None, "What?"), (4, "delta", None, "lost"),
        (5, "start", "assistant", None), (5, "delta", None, "bad"), (5, "regenerate", None, None), (5, "delta", None, "good"), (9, "delta", None, "x"),
    ]
    assert chat_format.fold(iter(log)) == [("user", "Hello"), ("assistant", "Hi"), ("user", "What?"), ("assistant", "good")]


def test_any_text_survives_formatting():
    make = random.Random(2)
    parts = [*chat_format.CONTROL, "<", "[", "\\", "|", "s>", "/s>", "a", "\n", ">"]
    for _ in range(5000):
        messages = [(make.choice(["assistant", "user", "".join(make.choices(parts, k=2))]), "".join(make.choices(parts, k=make.randrange(7)))) for _ in range(3)]
        text, spans = chat_format.render(messages)
        assert chat_format.parse(text) == messages
        learned = [chat_format.unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2])]
        assert learned == [body for role, body in messages if role == "assistant"]


def test_conversations_from_a_table(spark):
    rows = [(1, 2, 0, "delta", None, "b"), (1, 1, 0, "start", "assistant", "a"), (None, 1, 0, "start", None, None), (1, 1, 0, "start", "assistant", "a")]
    events = spark.createDataFrame(rows, chat_format.EVENTS)
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(events)).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (1, 2) and (found[None].n_turns, found[None].loss_chars) == (1, 0)
    assert chat_format.format_conversations(events.limit(0)).count() == 0
