"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from storyfeed.plans import archive_jobs, message_jobs, store_jobs
from tests.conftest import duck
from tests.helpers import as_bag

JOBS = {
    store_jobs: [
        "keyword_coverage_by_source", "keyword_coverage_by_outlet", "keyword_daily_volume", "story_overlap_days",
        "first_coverage_per_keyword", "feed_view", "keyword_feed_from_store", "lookup_keyword",
        "feeds_for_all_topics", "menu_keyword_feeds", "feed_page", "interleaved_outlet_feed",
        "upsert_items_compat", "store_as_of_batch", "retag_store_items",
        "item_store_compaction", "keyword_outlet_share", "outlet_first_coverage",
    ],
    message_jobs: [
        "route_by_topic", "decode_payload", "tagged_news", "tagged_posts", "news_items", "post_items",
        "message_log_to_item_store", "top_posts_per_keyword", "verified_share_per_keyword",
        "hashtags_per_keyword", "redelivered_messages", "parse_news", "flatten_news", "parse_user",
        "filter_period", "filter_period_compat", "tag_posts", "post_items_compat", "item_dates_compat",
        "message_log_to_item_store_compat", "coerce_item_fields", "rejected_item_quarantine", "unify_sources",
        "all_keyword_matches", "multi_keyword_search", "corrupt_message_quarantine", "upsert_items",
        "payload_field_report", "flatten_user", "news_payload_validation", "author_keyword_spread",
        "flatten_news_compat",
    ],
    archive_jobs: ["tweet_line_quarantine", "author_post_counts", "tweet_redelivery_dedupe", "publish_messages"],
}
CASES = [(module, name) for module, names in JOBS.items() for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, module, name, tables):
    tables_dir = f"{data_root}/{tables}"
    got = getattr(module, name)(spark, tables_dir).collect()
    expected = duck(tables_dir).execute(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert as_bag(got) == as_bag(expected)
