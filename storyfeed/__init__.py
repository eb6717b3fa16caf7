"""storyfeed: follow a story across news articles and social posts with Spark.

The package reads article CSV folders, post archives and a two-topic message
log, parses and tags every record with the story phrase it mentions, merges
both sources into one keyword-partitioned item store and serves per-story
feeds and reports from it.  Every step is a DataFrame transformation, so the
same code runs in batch and in Structured Streaming.

Start with ``storyfeed.session.build_session``; whole jobs live in
``storyfeed.plans`` and streams in ``storyfeed.streaming``.
"""

from storyfeed.schemas import FEED_COLUMNS, ITEM_COLUMNS
from storyfeed.session import build_session

__all__ = ["FEED_COLUMNS", "ITEM_COLUMNS", "build_session"]
