"""The corpus operators applied to whole tables of a folder.

Every function takes a session and a folder of Parquet tables, and reads all
rows and whole texts.  Tokenizer definitions are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyfeed.llm import decontamination, language_id, lm_scoring, mixing, near_dedup, packing, quality_rules, token_counts, topk_search, warc, whitening
from storyfeed.session import scratch_path, table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MOST_TOKENS = 1024


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same?  Each document's class, and the one of the class to keep."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 20th embedding, the 20 others with the highest inner product, components in steps of 1/64."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = embeddings.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", vector.alias("vector"))
    return topk_search.search(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its four main components, components in steps of 1/256."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return whitening.whiten(embeddings.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", vector.alias("vector")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable is each document, given all the others?"""
    return lm_scoring.score(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = language_id.held_out(F.col("doc_id"))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify_languages(docs.drop("lang"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What do the quality rules measure in each document, and does it pass them?"""
    judged = quality_rules.judge(_documents(spark, tables_dir).select("doc_id", "text"))
    q = F.col("quality")
    base_failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    return judged.select(
        "doc_id", q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["n_dup_lines"].alias("n_dup_lines"), q["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"),
        (~base_failed & (F.size(q["failed"]) == 0)).alias("kept"), q["failed"].alias("failed_rules"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which training sequence, and where in it, does each piece of each document lie?"""
    packed = packing.pack(packing.tokenize(_documents(spark, tables_dir), _tokenizer(WORD_TOKENIZER)))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, makes the archives readable by record, and reads every record back."""
    folder = scratch_path(spark, "archives")
    archives = warc.write_archives(spark.read.parquet(table_path(tables_dir, "pages")), f"{folder}/streams")
    records = warc.read(warc.normalize(archives, f"{folder}/records"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens does each document have, and is it longer than a context of 1,024?"""
    counts = token_counts.count_tokens(_documents(spark, tables_dir), _tokenizer(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which of its items?"""
    found = decontamination.find_leaks(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    n_hit = decontamination.words_hit()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of sources by weight?"""
    mixed = mixing.mix(_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")
