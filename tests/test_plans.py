"""Physical plans: narrow branches, pushed-down scans, bounded shuffles."""

from storyfeed.plans import consumer
from storyfeed.session import table_path
from storyfeed.sources.message_log import read_messages
from storyfeed.sources.topics import read_story_phrases
from tests.helpers import as_bag


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_branches_are_narrow_and_stay_in_the_jvm(spark, tables_dir):
    phrases = read_story_phrases(spark, table_path(tables_dir, "story_topics")).default
    messages = read_messages(spark, table_path(tables_dir, "messages"))
    for branch in (consumer.tagged_news(messages, phrases), consumer.tagged_posts(messages, phrases)):
        plan = plan_of(branch)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan
        assert plan.count("from_json") <= 2


def test_message_scan_prunes_columns(spark, tables_dir):
    phrases = read_story_phrases(spark, table_path(tables_dir, "story_topics")).default
    messages = read_messages(spark, table_path(tables_dir, "messages"))
    plan = plan_of(consumer.tagged_news(messages, phrases))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan


def test_keyword_lookup_reaches_the_scan_through_resolution(spark, tables_dir):
    from storyfeed.plans import store_jobs

    plan = plan_of(store_jobs.lookup_keyword(spark, tables_dir, "Tarnmoor Flood"))
    assert "PushedFilters: [IsNotNull(keyword), EqualTo(keyword,Tarnmoor Flood)]" in plan
    assert "WindowGroupLimit" in plan


def test_top_posts_limit_inside_tasks(spark, tables_dir):
    from storyfeed.plans import message_jobs

    plan = plan_of(message_jobs.top_posts_per_keyword(spark, tables_dir))
    assert "row_number(), 10, Partial" in plan


def test_repeated_appends_classify_lines_once(spark, scratch, monkeypatch):
    from storyfeed.plans import archive_jobs

    plans, publish = [], archive_jobs.publish

    def watched(records, *args, **options):
        plans.append(records._jdf.queryExecution().optimizedPlan().toString())
        publish(records, *args, **options)

    monkeypatch.setattr(archive_jobs, "publish", watched)
    # Made-up archive lines: equal ones, a null, a blank, a cut-off and a non-object line, and another kind of object.
    lines = [("a.json", 0, '{"id": 1}'), ("a.json", 1, '{"id": 1}'), ("a.json", 2, None), ("a.json", 3, " "), ("a.json", 4, "{cut")]
    lines += [("b.json", 0, "[]"), ("b.json", 1, '{"id": "é"}'), ("b.txt", 0, '{"id": 2}')]
    spark.createDataFrame(lines, "object_key string, line_no bigint, line string").write.parquet(table_path(scratch, "tweet_lines"))
    found = as_bag(archive_jobs.publish_messages(spark, scratch).collect())
    assert found == {("twitter", '{"id": 1}', 4): 4, ("twitter", '{"id": "é"}', 2): 2}
    assert len(plans) == 2 and not any("from_json" in plan for plan in plans)
