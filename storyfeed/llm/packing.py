"""Packing tokenized documents into sequences of fixed length.

Documents become pieces of at most one sequence each.  Pieces are dealt at
random into groups, and every group is packed on its own by first-fit
decreasing: longest piece first, each into the first sequence with room.  A
tournament tree over the free space of the sequences finds that one in a
logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.llm.storage import prepare_text_tasks, stored

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
# Pieces packed in one go.
GROUP_PIECES = 8192


class TournamentTree:
    """Free space of a row of bins; every inner node knows the most below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; the bin and its free space before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        bin_, free = node - self.leaves, most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return bin_, free


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every size and its offset there.  No size may exceed ``capacity``."""
    tree = TournamentTree(len(sizes), capacity)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for k in np.argsort(-sizes, kind="stable").tolist():
        bins[k], free = tree.take(int(sizes[k]))
        offsets[k] = capacity - free
    return bins, offsets


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit numbers, of texts whose words recur.

    For tokenizers that drop white space, a text's ids are those of its words
    one after another, so every word is encoded once and then looked up.  If
    the tokenizer also ignores case and cuts between letters and punctuation,
    ``Word,`` is looked up as ``word`` and ``,``.  That holds for ASCII letters
    only: others may end in a mark once lowered, which joins the punctuation.
    """

    MOST_WORDS = 1 << 19
    PUNCTUATION = ".,;:!?|"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        encode, word, mark = self._encode, self._encode("nationalities"), self._encode(",")
        self.by_word = encode("a \n b") == encode("a") + encode("b") and not encode(" \n")
        self.folds = encode("NationaLities") == word and encode("nationalities,") == word + mark
        self.folds = self.folds and self._letters("nationalities") == word

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of a word of lower-case ASCII letters, which no earlier step of the tokenizer alters."""
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word)])

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.PUNCTUATION)
        if not self.folds:
            ids = self._encode(word)
        elif stem != word and stem[-1:].isascii() and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isascii() and word.isalpha():
            small = word.lower()
            ids = self._letters(word) if small == word else self[small]
        else:
            ids = self._encode(word)
        if len(self) < self.MOST_WORDS:  # frequent words come early
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, so that its words last from task to task."""
    return WordEncoder(definition)


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, ids)``: every document's tokens, cut into pieces of at most ``length``.

    ``tokenizer_file`` is the JSON definition of a tokenizer; only the driver
    reads it.  Each document ends with the id ``end``; a null text counts as
    empty and has that id alone.  ``ids`` holds little-endian 32-bit numbers.
    """
    spark = docs.sparkSession
    prepare_text_tasks(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    tail = np.array([end], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition.value)
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        for batch in batches:
            for first in range(0, len(batch), 256):
                part, rows = batch.slice(first, 256), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode(text or "") + tail
                    total = len(ids) // 4
                    for start in range(0, total, length):
                        cut = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, len(cut) // 4, total, cut))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, size_col: str = "length", seed: int = 0) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``, which replace columns of those names.

    Sizes lie between 1 and ``length``.  Pieces of a sequence follow each
    other without gaps from offset 0.  Repeated rows are packed separately.
    All other columns, such as the token ids, stay with their piece.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_group")]
    pieces = stored(pieces.select(kept), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), *kept), F.lit(groups)))

    def fill(group: pa.Table) -> pa.Table:
        # In a fixed order, so that a task that runs again gives the same sequences.
        order = pc.sort_indices(group, sort_keys=[(c, "ascending") for c in kept]).to_numpy()
        places = np.empty((2, len(order)), np.int64)
        places[:, order] = first_fit_decreasing(group[size_col].to_numpy().astype(np.int64)[order], length)
        places[0] += group["_group"][0].as_py() * (1 << 24)
        packed = group.select(kept)
        return packed.append_column("sequence_id", pa.array(places[0])).append_column("offset", pa.array(places[1]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("_group").applyInArrow(fill, f"{schema}, sequence_id long, offset long")
