"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept; its result is written as Parquet and read again, so a failure
costs one step and no plan grows without end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storyfeed.llm import language_id, mixing, near_dedup, packing, quality_rules
from storyfeed.llm.queries import WORD_TOKENIZER
from storyfeed.llm.storage import stored
from storyfeed.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by the weights of their sources; one that is taken twice has two rows."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs every document's tokens into sequences of 4,096: a row per piece, with its token ids and its place."""
    return packing.pack(packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)))


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
