"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:
``near_dedup``, ``topk_search``, ``lm_scoring``, ``language_id``,
``quality_rules``, ``packing``, ``warc``, ``token_counts``, ``chat_format``
and ``mixing``.  ``queries`` applies them to whole Parquet tables.
"""
