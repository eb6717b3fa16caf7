"""Stupid-backoff language-model scores of documents, from counts over the whole corpus.

A word scores ``count(triple) / count(first two words of it)`` by the two words
before it.  If no other document has the triple, it scores 0.4 times the same
ratio for the pair, and if none has the pair, 0.16 times its share of all words.
Every count leaves out the document that is scored.  A document's score is the
mean logarithm over its words.

Every word, pair and triple counts, however rare, so no table of counts fits
into a broadcast.  Documents are taken in blocks.  A block's distinct n-grams,
as hashes, are joined to the counts, which are partitioned by ranges of the
hash, and the counts come back to the block in the same order.  As a block asks
once for what it holds many times, and ranges are as many as the text needs, an
n-gram that occurs everywhere is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.storage import prepare_text_tasks, stored
from storyfeed.llm.text import mix64, text_slices, word_hashes

BACKOFF = 0.4
ORDERS = 3
# Bytes of text in a block of documents (a longer document is a block), and for each range of the counts.
BLOCK_BYTES = 8 << 20
RANGE_BYTES = 8 << 20

# Hashes are so long that an n-gram shares its own with another one at a chance of at most 2 ** -SPARE_BITS.
SPARE_BITS = 20

# Stands before the first word of a text; pairs and triples begin with different marks.
START = np.uint64(0x5851F42D4C957F2D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

BLOCK_COLUMNS = "block long, ids array<long>, sizes binary, distinct binary, places binary, n_words long, n_texts long"
_BLOCK_TYPE = pa.schema([
    ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("distinct", pa.binary()),
    ("places", pa.binary()), ("n_words", pa.int64()), ("n_texts", pa.int64()),
])
_SCORE_TYPE = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_score", pa.float64())])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, numbers of words and hashed words of successive blocks of documents."""
    ids, sizes, words, held = [], [], [], 0
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            found, at = word_hashes(data, bounds)
            ids += batch.column(0).slice(first, len(at) - 1).to_pylist()
            sizes.append(np.diff(at))
            words.append(found)
            held += len(data) + 8 * len(at)
            if held >= BLOCK_BYTES:
                yield ids, np.concatenate(sizes), np.concatenate(words)
                ids, sizes, words, held = [], [], [], 0
    if ids:
        yield ids, np.concatenate(sizes), np.concatenate(words)


def _after(values: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """For every word of a block, the value of the word before it; ``start`` for the first of a text."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = start
    return before


def _ngrams(words: np.ndarray, sizes: np.ndarray, bits: int) -> list[np.ndarray]:
    """For every word of a block, hashes of ``bits`` bits of the word, the pair and the triple that end there."""
    grams = [words]
    while len(grams) < ORDERS:
        grams.append(mix64(_after(grams[-1], sizes, START + np.uint64(len(grams))) * _FACTOR + words))
    return [g >> np.uint64(64 - bits) for g in grams]


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their high bytes, mostly zeros, side by side."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    """The packed numbers of every row."""
    out = []
    for value in column:
        packed = value.as_buffer()
        planes = pa.decompress(packed[8:], int.from_bytes(packed[:8].to_pybytes(), "little"), codec="zstd")
        planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
    return out


def _gaps(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes as differences, which take fewer bytes; a running sum restores them."""
    return np.diff(hashes, prepend=np.uint64(0))


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents, each with its distinct words and every word's place among them."""
    block = TaskContext.get().partitionId() << 32
    for ids, sizes, words in _blocks(batches):
        distinct, places, times = np.unique(words, return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which take fewer bytes.
        by_times = np.argsort(-times)
        rank = np.empty(len(distinct), np.uint32)
        rank[by_times] = np.arange(len(distinct), dtype=np.uint32)
        yield pa.RecordBatch.from_pylist([{
            "block": block, "ids": ids, "sizes": _pack(sizes), "distinct": _pack(distinct[by_times]),
            "places": _pack(rank[places]), "n_words": len(words), "n_texts": int((sizes > 0).sum()),
        }], _BLOCK_TYPE)
        block += 1


def _words(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of words, distinct words and places of the one block of a table."""
    return tuple(_unpack(block[name], kind)[0] for name, kind in (("sizes", np.int64), ("distinct", np.uint64), ("places", np.uint32)))


def _add_up(rows: pa.Table) -> pa.Table:
    """The corpus counts of one range of hashes, for every block that asks for some of them."""
    hashes, counts = [np.cumsum(gaps, dtype=np.uint64) for gaps in _unpack(rows["gaps"], np.uint64)], _unpack(rows["counts"], np.uint32)
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts))[at].astype(np.uint64)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    totals = pa.array([_pack(part) for part in np.split(totals, cuts)], pa.binary())
    return pa.table({"block": rows["block"], "hash_range": rows["hash_range"], "totals": totals})


def _elsewhere(grams: np.ndarray, doc: np.ndarray, hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For every n-gram of a block, how often it occurs in other documents than its own."""
    distinct, at = np.unique(grams, return_inverse=True)
    _, own, times = np.unique(doc * len(distinct) + at, return_inverse=True, return_counts=True)
    return totals[np.searchsorted(hashes, distinct)][at] - times[own]


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)``, one row per row of ``docs``.

    Words are runs of characters other than space and ``\\t``-``\\r``, and A-Z
    count as a-z.  A null text counts as empty; texts without words have the
    score 0 and no mean.  Copies of a text count as other documents.  A word
    that no other document has counts as if it occurred once.
    """
    prepare_text_tasks(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    blocks = stored(texts.mapInArrow(_number_words, BLOCK_COLUMNS), "numbered-words")
    all_words, all_texts = (n or 0 for n in blocks.agg(F.sum("n_words"), F.sum("n_texts")).first())
    bits = min(64, (ORDERS * all_words).bit_length() + SPARE_BITS)
    # A range is the hashes that begin with the same bits.
    shift = np.uint64(bits - min(bits, max(1, (n_bytes // RANGE_BYTES).bit_length())))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(k, 1) for batch in batches for k in range(len(batch))):
            sizes, distinct, places = _words(block)
            if not len(places):
                continue
            hashes, counts = np.unique(np.concatenate(_ngrams(distinct[places], sizes, bits)), return_counts=True)
            ranges, first = np.unique(hashes >> shift, return_index=True)
            cuts = [*first.tolist(), len(hashes)]
            yield pa.RecordBatch.from_pydict({
                "block": [block["block"][0].as_py()] * len(ranges),
                "hash_range": ranges.astype(np.int64),
                "gaps": [_pack(_gaps(hashes[a:b])) for a, b in zip(cuts, cuts[1:])],
                "counts": [_pack(counts[a:b].astype(np.uint32)) for a, b in zip(cuts, cuts[1:])],
            })

    def rate(block: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, distinct, places = _words(block)
        sums = np.zeros(len(sizes))
        if len(places):
            totals = np.concatenate(_unpack(answers.sort_by("hash_range")["totals"], np.uint64)).astype(np.int64)
            grams = _ngrams(distinct[places], sizes, bits)
            hashes = np.unique(np.concatenate(grams))  # in the order of the totals
            doc = np.repeat(np.arange(len(sizes)), sizes)
            found = [_elsewhere(g, doc, hashes, totals) for g in grams]
            # From the single word up, each longer n-gram that occurs elsewhere replaces the shorter one's score.
            scores = BACKOFF ** (ORDERS - 1) * np.maximum(found[0], 1) / np.maximum(all_words - sizes[doc], 1)
            for order in range(1, ORDERS):
                seen = found[order] > 0
                before = _after(found[order - 1], sizes, all_texts - 1)
                scores[seen] = BACKOFF ** (ORDERS - 1 - order) * found[order][seen] / before[seen]
            sums = np.bincount(doc, np.log(scores), len(sizes))
        return pa.table([block["ids"].combine_chunks().flatten(), sizes, sums], schema=_SCORE_TYPE)

    asked = blocks.select("block", "sizes", "distinct", "places").mapInArrow(ask, "block long, hash_range long, gaps binary, counts binary")
    answers = asked.groupBy("hash_range").applyInArrow(_add_up, "block long, hash_range long, totals binary")
    scores = blocks.drop("n_words", "n_texts").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
