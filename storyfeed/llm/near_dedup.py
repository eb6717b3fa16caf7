"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

1. Every text becomes its set of distinct five-word shingles.  Texts with the
   same set are copies; the one with the smallest id stands for all of them.
   A text is known by its id and a hash, as texts may share an id.
2. Two fixed permutations of the 32-bit numbers give all signature
   coordinates: shingles go through the first, and coordinate ``k`` is the
   least value that the second, shifted round by ``k``, assigns to any of them.
3. Coordinates are cut into bands.  Texts that agree in a band join one
   family.  Two texts at the threshold of 0.75 agree in no band with a
   probability of about 2e-6.
4. Within a family, similarities are computed on the full shingle sets, and
   only links at or above the threshold count.  Large families are dealt out
   in pairs of blocks, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.components import connected_components
from storyfeed.llm.text import mix64, shingle_sets
from storyfeed.llm.storage import prepare_text_tasks
from storyfeed.session import cut_lineage

BANDS = 48
ROWS = 5
THRESHOLD_PERCENT = 75
# Documents compared in one go: small families together, large ones by pairs of blocks.
TOGETHER = 256
BLOCK = 512


def _permute(x: np.ndarray, spare: np.ndarray) -> None:
    """One permutation of the unsigned 32-bit numbers, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    np.right_shift(x, np.uint32(16), out=spare)
    np.bitwise_xor(x, spare, out=x)


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of non-empty shingle sets: one row per set, ``size`` coordinates each."""
    out = np.empty((len(sets), size), np.uint32)
    if not sets:
        return out
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    # The first permutation acts on shingles that mix64 has already reduced to 32 bits.
    first = (mix64(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    shifted, spare = np.empty_like(first), np.empty_like(first)
    _permute(first, spare)
    for k in range(size):
        np.add(first, np.uint32(k), out=shifted)  # wraps round at 2**32
        _permute(shifted, spare)
        out[:, k] = np.minimum.reduceat(shifted, starts)
    return out


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per signature and band."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            full = [s for s in sets if len(s)]
            keys = band_keys(signatures(full)) if full else np.zeros((0, BANDS), np.int64)
            sizes = np.array([len(s) for s in sets], np.int64)
            bounds = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(sets)),
                    pa.array(sizes),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel())),
                    batch.column(2).slice(first, len(sets)),
                ],
                ["doc_id", "n_shingles", "content", "bands", "text_key"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            parts = [batch.column(k).slice(first, len(sets)) for k in range(2, batch.num_columns)]
            shingles = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), shingles, *parts], ["doc_id", "shingles", "text_key", "team", "low", "high"]
            )


def linked(sets: list[np.ndarray], percent: int = THRESHOLD_PERCENT) -> np.ndarray:
    """For every pair of sets, whether their Jaccard similarity reaches ``percent``; exact."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[term] > 1  # the others are in no intersection
    owner, term = owner[shared], np.unique(term[shared], return_inverse=True)[1]
    order = np.argsort(term, kind="stable")
    owner, term = owner[order], term[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 8192
    for start in range(0, int(term[-1]) + 1 if len(term) else 0, width):
        a, b = np.searchsorted(term, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], term[a:b] - start] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Each text that has links, with the smallest text that it reaches within the group."""
    group = group.sort_values(["doc_id", "text_key"])
    ids, keys = group["doc_id"].to_numpy(), group["text_key"].to_numpy()
    near = linked([np.frombuffer(s, np.uint64) for s in group["shingles"]])
    root = np.full(len(ids), -1)
    for k in range(len(ids)):
        fresh = np.array([k]) if root[k] < 0 else np.zeros(0, int)
        while len(fresh):
            root[fresh] = k
            fresh = np.flatnonzero(near[fresh].any(axis=0) & (root < 0))
    ends = {"a_id": ids, "a_key": keys, "b_id": ids[root], "b_key": keys[root]}
    return pd.DataFrame(ends)[root != np.arange(len(ids))]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text, text_key)``."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links,
    its own included, and ``kept`` marks that document.  Ids are integers.
    A null or empty text, or one of white space only, has no shingles and no
    links.  Rows that repeat an id are each judged by their own text; if their
    texts are near duplicates, one text is kept.  A row
    without an id has the component of its text, if it has one, and is kept.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    return _judged(_keyed(docs, id_col, text_col)).drop("text_key")


def _judged(texts: DataFrame) -> DataFrame:
    """The rows of :func:`near_duplicates` with their ``text_key``."""
    prepare_text_tasks(texts.sparkSession)
    features = cut_lineage(
        texts.mapInArrow(_features, "doc_id long, n_shingles long, content binary, bands array<long>, text_key long")
    )
    known = features.where("content is not null and doc_id is not null")
    first = known.groupBy("content").agg(F.min(F.struct("doc_id", "text_key", "bands")).alias("f"))
    distinct = cut_lineage(first.select("content", F.struct("f.doc_id", "f.text_key").alias("node"), "f.bands"))

    members = distinct.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("last > b")
    near = members.join(buckets.select("band", "b"), "band").select(F.col("node").alias("a"), "b")
    families = cut_lineage(connected_components(near))

    links = _family_links(texts, families)
    components = connected_components(links)
    labels = distinct.join(components, "node", "left").select("content", F.coalesce("component", "node").alias("first"))
    is_first = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key"))
    return features.join(labels, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.col("doc_id").isNull() | F.coalesce(is_first, F.lit(True))).alias("kept"), "text_key",
    )


def _family_links(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Verified links ``(a, b)`` that connect what similarity connects within each family."""
    sizes = families.groupBy("component").count()
    teams = max(1, -(-families.count() // TOGETHER))
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = families.join(sizes, "component").select(
        "node.doc_id", "node.text_key", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
        (blocks > 1).alias("large"),
    )
    dealt = dealt.select(
        "doc_id",
        "text_key",
        F.when(F.col("large"), F.xxhash64("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(teams))).alias("team"),
        F.when(F.col("large"), F.least("own", "other")).otherwise(-1).alias("low"),
        F.when(F.col("large"), F.greatest("own", "other")).otherwise(-1).alias("high"),
    )
    sets = texts.join(dealt, ["doc_id", "text_key"]).select("doc_id", "text", "text_key", "team", "low", "high").mapInArrow(
        _sets, "doc_id long, shingles binary, text_key long, team long, low int, high int"
    )
    links = sets.groupBy("team", "low", "high").applyInPandas(_links, "a_id long, a_key long, b_id long, b_key long")
    return links.select(*(F.struct(F.col(f"{e}_id").alias("doc_id"), F.col(f"{e}_key").alias("text_key")).alias(e) for e in "ab"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each class, the one with the smallest id.

    Of rows that repeat both id and text, one stays.  Rows without an id all stay.
    """
    judged = _judged(_keyed(docs, id_col, text_col)).where("kept and doc_id is not null")
    key = "_text_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    kept = judged.select(F.col("doc_id").alias(id_col), F.col("text_key").alias(key))
    named = docs.where(F.col(id_col).isNotNull()).withColumn(key, F.xxhash64(text_col))
    named = named.join(kept, [id_col, key], "left_semi").dropDuplicates([id_col, key])
    return named.select(docs.columns).union(docs.where(F.col(id_col).isNull()))
