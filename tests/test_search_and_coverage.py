"""Search, suggested words, revisions, echoes, tone and influence, against plain Python over whole tables."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date

import pytest
import regex

from storyfeed.operators import coverage, influence, viewpoints
from storyfeed.plans import archive_jobs, message_jobs, store_jobs
from storyfeed.sources.news_csv import type_cells
from storyfeed.sources.topics import read_story_phrases

TABLES = ["sf0.01", "odd"]


def words(text, kinds=r"[\p{L}\p{N}]+"):
    return [w.lower() for w in regex.findall(kinds, text or "")]


def current_items(spark, tables_dir):
    best = {}
    for r in spark.read.parquet(f"{tables_dir}/item_store.parquet").collect():
        key = r.keyword, r.topic, r.id
        if key not in best or (r.batch_id, r.offset) > (best[key].batch_id, best[key].offset):
            best[key] = r
    return list(best.values())


def article_rows(spark, tables_dir):
    cells = spark.read.parquet(f"{tables_dir}/news_rows.parquet")
    rows = type_cells(cells)
    return rows, list({(r.source_file, r.row_num): r for r in rows.collect() if r.id is not None}.values())


def newest(rows):
    return {r.id: r for r in sorted(rows, key=lambda r: (r.source_file, r.row_num))}


@pytest.mark.parametrize("tables", TABLES)
@pytest.mark.parametrize("query", ["Bridge repair", "REPAIR, the  bridge;the!", "nosuchword", "…"])
def test_search_scores(spark, data_root, tables, query):
    items = {(r.keyword, r.topic, r.id): words(f"{r.title or ''} {r.content or ''}") for r in current_items(spark, f"{data_root}/{tables}")}
    mean = sum(map(len, items.values())) / len(items)
    expected = defaultdict(float)
    for word in set(words(query)):
        uses = {k: w.count(word) for k, w in items.items() if word in w}
        for k, f in uses.items():
            rarity = math.log(1 + (len(items) - len(uses) + 0.5) / (len(uses) + 0.5))
            expected[k] += rarity * 2.2 * f / (f + 0.3 + 0.9 * len(items[k]) / mean)
    found = {(r.keyword, r.topic, r.id): r.score for r in store_jobs.search_items(spark, f"{data_root}/{tables}", query).collect()}
    assert found == pytest.approx(dict(expected))


def test_a_built_index_is_searched_without_the_store(spark, data_root, scratch):
    first = store_jobs.search_items(spark, f"{data_root}/sf0.01", "flood", f"{scratch}/index").count()
    assert first > 0 and store_jobs.search_items(spark, "/nowhere", "flood", f"{scratch}/index").count() == first


@pytest.mark.parametrize("tables", TABLES)
def test_suggested_words(spark, data_root, tables):
    items = [(r.keyword, set(words(r.content))) for r in current_items(spark, f"{data_root}/{tables}") if r.content is not None]
    filed, used, both = Counter(k for k, _ in items), Counter(), Counter()
    for keyword, own in items:
        used.update(own)
        both.update((keyword, w) for w in own)
    ranked, n = defaultdict(list), len(items)
    for (keyword, w), c in both.items():
        if c * n > filed[keyword] * used[w] and w not in words(keyword):
            ranked[keyword].append((-c / n * math.log(c * n / (filed[keyword] * used[w])), w, c))
    expected = {(k, i + 1): (w, c) for k, own in ranked.items() for i, (_, w, c) in enumerate(sorted(own)[:10])}
    found = {(r.keyword, r.rank): (r.word, r["items"]) for r in store_jobs.suggest_story_keywords(spark, f"{data_root}/{tables}").collect()}
    assert found == expected


@pytest.mark.parametrize("tables", TABLES)
def test_articles_behind_posts(spark, data_root, tables):
    def day(text):
        try:
            return date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
        except ValueError:
            return None

    items, expected = [r for r in current_items(spark, f"{data_root}/{tables}") if day(r.date)], {}
    for post in (r for r in items if r.topic == "twitter"):
        before = [r for r in items if r.topic == "news" and r.keyword == post.keyword and r.date <= post.date]
        last = max((r.date for r in before), default=None)
        behind = [r for r in before if r.date == last]
        days = (day(post.date) - day(last)).days if last else None
        expected[post.keyword, post.id] = (last, days, len(behind), sorted({r.publication for r in behind if r.publication is not None}))
    found = store_jobs.articles_behind_posts(spark, f"{data_root}/{tables}").collect()
    assert {(r.keyword, r.id): (r.article_date, r.days, r.articles, r.publications) for r in found} == expected


@pytest.mark.parametrize("tables", TABLES)
def test_influence_of_accounts(spark, data_root, tables):
    links, accounts = set(), set()
    for r in spark.read.parquet(f"{data_root}/{tables}/tweet_lines.parquet").collect():
        try:
            post = json.loads(r.line)
            author, _ = post["user"]["id"] + 0, post["id"] + 0
        except (ValueError, KeyError, TypeError):
            continue
        if not r.object_key.endswith(".json"):
            continue
        accounts.add(author)
        for m in (post.get("entities") or {}).get("user_mentions") or []:
            if (post.get("text") or "").startswith(f"RT @{m['screen_name']}:"):
                accounts.add(m["id"])
                links.add((author, m["id"]))
    links = {(a, b) for a, b in links if a != b}
    fan_out, n = Counter(a for a, _ in links), len(accounts)
    score = dict.fromkeys(accounts, 1 / n)
    for _ in range(200):
        free = sum(s for a, s in score.items() if a not in fan_out)
        new = dict.fromkeys(accounts, 0.15 / n + 0.85 * free / n)
        for a, b in links:
            new[b] += 0.85 * score[a] / fan_out[a]
        score = new
    found = archive_jobs.account_influence(spark, f"{data_root}/{tables}").collect()
    assert {r.user_id: r.influence for r in found} == pytest.approx(score, rel=1e-3)
    assert {r.user_id: r.shared_by for r in found if r.shared_by} == Counter(b for _, b in links)


def test_influence_without_any_share(spark):
    lines = spark.createDataFrame([('{"id": 1, "user": {"id": 5}, "text": "alone"}',), ("",), (None,)], "line string")
    found = influence.account_influence(influence.reshares(lines)).collect()
    assert [tuple(r) for r in found] == [(5, 0, 1.0)]
    assert influence.account_influence(influence.reshares(lines.limit(0))).count() == 0


def test_influence_never_broadcasts_accounts(spark, monkeypatch):
    plans, cut = [], influence.cut_lineage

    def recorded(df):
        after = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return after

    monkeypatch.setattr(influence, "cut_lineage", recorded)
    shares = spark.createDataFrame([(1, [4]), (2, [1]), (3, [1, 2]), (4, [])], "author long, shared array<long>")
    assert influence.account_influence(shares).count() == 4
    assert sum("SortMergeJoin" in p for p in plans) > 3 and not any("Broadcast" in p for p in plans)


@pytest.mark.parametrize("tables", TABLES)
def test_revisions_over_whole_tables(spark, data_root, tables):
    table, rows = article_rows(spark, f"{data_root}/{tables}")
    chains, expected = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r.source_file, r.row_num)):
        chains[r.id].append(r)
    for id_, chain in chains.items():
        for k in range(1, len(chain)):
            changed = [c for c in coverage.COMPARED if chain[k][c] != chain[k - 1][c]]
            if changed:
                expected[id_, k + 1] = (chain[k].source_file, chain[k].row_num, chain[k].publication, changed)
    found = coverage.revisions(table).collect()
    assert expected and {(r.id, r.version): (r.source_file, r.row_num, r.publication, r.changed) for r in found} == expected


def test_an_undone_change_is_two_revisions(spark):
    # Made-up versions: the title changes and changes back, an author goes missing, a version repeats the one before.
    rows = [("a", 1, "T", "X"), ("a", 2, "t", "X"), ("a", 2, "t", "X"), ("b", 1, "T", "X"), ("b", 2, "T", None), ("b", 3, "T", None), ("c", 0, "T", "X ")]
    table = spark.createDataFrame(
        [(f, n, 7, title, "P", author, None, None, None, None, "body") for f, n, title, author in rows],
        "source_file string, row_num long, id int, title string, publication string, author string, date date, year float, month float, url string, content string")
    found = sorted((r.version, r.changed) for r in coverage.revisions(table).collect())
    assert found == [(2, ["title"]), (3, ["title"]), (4, ["author"]), (6, ["author"])]


@pytest.mark.parametrize("tables", TABLES)
def test_quotations_echoes_and_reporting(spark, data_root, tables):
    table, rows = article_rows(spark, f"{data_root}/{tables}")
    current = newest(rows)
    articles = coverage.current_articles(table)

    quoted = defaultdict(dict)
    for r in current.values():
        for q in re.findall("“([^“”]*)”", r.content or ""):
            if r.publication is not None and words(q):
                quoted[" ".join(words(q))][r.id] = r
    expected = {}
    for q, own in quoted.items():
        outlets, dates = {r.publication for r in own.values()}, [r.date for r in own.values() if r.date]
        first = min(dates, default=None)
        if len(outlets) > 1:
            expected[q] = (len(own), len(outlets), first, sorted({r.publication for r in own.values() if first and r.date == first}))
    found = {r.quotation: (r.articles, r.outlets, r.first_date, r.first_outlets) for r in coverage.quotation_spread(articles).collect()}
    assert expected and found == expected

    dated = [r for r in current.values() if r.publication is not None and r.date]
    bodies = {r.id: f" {' '.join(words(r.content))} " for r in dated}
    echoes = {
        (a.id, b.id, (b.date - a.date).days)
        for a in dated if len(words(a.title)) >= 5
        for b in dated if a.publication != b.publication and b.date > a.date and f" {' '.join(words(a.title))} " in bodies[b.id]
    }
    assert echoes and {(r.id, r.echo_id, r.days) for r in coverage.headline_echoes(articles).collect()} == echoes

    phrases = read_story_phrases(spark, f"{data_root}/{tables}/story_topics.parquet").default
    tags = Counter()
    for r in current.values():
        starts = [((r.content or "").index(p), i, p) for i, p in enumerate(phrases) if p in (r.content or "")]
        if r.publication is not None:
            tags[r.publication, min(starts)[2] if starts else None] += 1
    outlets, stories, n = Counter(), Counter(), sum(tags.values())
    for (p, k), c in tags.items():
        outlets[p] += c
        stories[k] += c
    ratios = {(p, k): tags[p, k] * n / (outlets[p] * stories[k]) for p in outlets for k in stories if k is not None}
    assert {(r.publication, r.keyword): r.ratio for r in coverage.reporting_ratio(articles, phrases).collect()} == pytest.approx(ratios)


def test_viewpoints_share_ranks_and_skip_texts_without_words(spark):
    # Made-up items of one story: two outlets with equal tone, a worse one, one without words, and the public.
    rows = [("news", "A", "good day"), ("news", "B", "a GOOD day, a good one"), ("news", "C", "bad"), ("news", "D", "12 !"), ("news", None, None),
            ("twitter", None, "Good? Bad."), ("twitter", "x", "day")]
    items = spark.createDataFrame([("k", t, p, c) for t, p, c in rows], "keyword string, topic string, publication string, content string")
    lexicon = spark.createDataFrame([("good", True), ("bad", False), ("day", True)], "word string, is_positive boolean").where("word <> 'day'")
    found = {(r.topic, r.publication): (r["items"], r.positive, r.negative, r.words, r.tone_rank) for r in viewpoints.story_viewpoints(items, lexicon).collect()}
    assert found == {("news", "A"): (1, 1, 0, 2, 1), ("news", "B"): (1, 2, 0, 6, 2), ("news", "C"): (1, 0, 1, 1, 4), ("news", "D"): (1, 0, 0, 0, None),
                     ("news", None): (1, 0, 0, 0, None), ("twitter", None): (2, 1, 1, 3, 3)}
    tied = viewpoints.story_viewpoints(items.where("publication in ('A', 'C')").union(items.where("publication = 'A'").replace("A", "Z")), lexicon)
    assert sorted((r.publication, r.tone_rank) for r in tied.collect()) == [("A", 1), ("C", 3), ("Z", 1)]


@pytest.mark.parametrize("tables", TABLES)
def test_viewpoints_over_whole_tables(spark, data_root, tables):
    lexicon = {r.word: r.is_positive for r in spark.read.parquet(f"{data_root}/{tables}/sentiment_words.parquet").collect()}
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for r in message_jobs.message_log_to_item_store(spark, f"{data_root}/{tables}").collect():
        own, used = totals[r.keyword, r.topic, r.publication], words(r.content, r"\p{L}+")
        own[0] += 1
        own[1] += sum(lexicon.get(w) is True for w in used)
        own[2] += sum(lexicon.get(w) is False for w in used)
        own[3] += len(used)
    found = message_jobs.story_viewpoints(spark, f"{data_root}/{tables}").collect()
    assert {(r.keyword, r.topic, r.publication): [r["items"], r.positive, r.negative, r.words] for r in found} == totals


def test_withdrawn_posts_leave_no_version_in_the_store(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    withdrawn = {r.id for r in message_jobs.withdrawn_posts(spark.read.parquet(f"{tables_dir}/messages.parquet")).collect()}
    expected = {(r.topic, r.id) for r in message_jobs.message_log_to_item_store(spark, tables_dir).collect() if r.topic == "news" or r.id not in withdrawn}
    kept = message_jobs.withdraw_deleted_posts(spark, tables_dir, f"{scratch}/store").collect()
    assert {(r.topic, r.id) for r in kept} == expected
    written = spark.read.parquet(f"{scratch}/store").where("topic = 'twitter'")
    assert withdrawn and not withdrawn & {r.id for r in written.collect()}
