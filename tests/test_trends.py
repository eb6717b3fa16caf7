"""Hourly trends of a streamed message log."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

from storyfeed.plans import consumer
from storyfeed.sources.topics import read_story_phrases
from storyfeed.streaming import trends


def test_late_messages_count_in_their_own_hour(spark, tables_dir, scratch):
    phrases = read_story_phrases(spark, f"{tables_dir}/story_topics.parquet").default
    messages = spark.read.parquet(f"{tables_dir}/messages.parquet")
    log, output, checkpoint = f"{scratch}/log", f"{scratch}/counts", f"{scratch}/checkpoint"
    # The newest messages arrive first, so most of the second part is late; the stream restarts in between.
    for part in ("partition = 2", "partition < 2"):
        messages.where(part).write.mode("append").parquet(log)
        trends.start_hourly_counts(spark, log, phrases, output, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination()

    rows = Counter()
    for tagged in (consumer.tagged_news, consumer.tagged_posts):
        for r in tagged(messages, phrases, carry=["timestamp"]).select("keyword", "timestamp").collect():
            rows[r.keyword, r.timestamp.replace(minute=0, second=0, microsecond=0)] += 1
    rise = {(k, h): n - Fraction(sum(rows[k, h - timedelta(hours=d)] for d in range(1, 25)), 24) for (k, h), n in list(rows.items()) if n}
    by_hour = defaultdict(list)
    for (_, h), r in rise.items():
        by_hour[h].append(r)
    found = {(r.keyword, r.hour): r for r in trends.read_trends(spark, output).collect()}
    assert found.keys() == rise.keys() and len({h for _, h in found}) > 24
    for (keyword, hour), r in found.items():
        own = rise[keyword, hour]
        assert r.rows == rows[keyword, hour] and abs(r.rise - own) < 1e-9 and abs(r.usual - (r.rows - own)) < 1e-9
        assert r.trend_rank == 1 + sum(other > own for other in by_hour[hour])
