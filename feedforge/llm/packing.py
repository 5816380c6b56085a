"""Packing of tokenized documents into training sequences of fixed capacity.

Sum-of-squares rule: let N(g) be the number of open sequences with g free places. A piece
goes to the open sequence with room for it where the sum of N(g)^2 becomes smallest; this keeps
gaps of all sizes in stock, so later pieces find an exact fit. A new sequence is opened only if
the piece fits in no open one. Pieces are offered longest first.

Only lengths matter for the placement, so ids never move: documents are tokenized where they
are read, and groups of some ten thousand pieces are packed each in a task of its own. The
number of groups follows the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedforge.llm.runtime import documents, prepare, stored
from feedforge.llm.textbytes import byte_codes, inverse_base, mix, powers, prefix_sums, slices

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 0
PIECES_PER_GROUP = 20_000
CACHED_WORDS = 1_000_000

# Byte classes for cutting texts where the tokenizer always separates tokens: 0 white space,
# 1 ASCII letters, 2 ASCII punctuation but the apostrophe (which starts "'s"), 3 all else.
_CLASS = np.full(256, 3, dtype=np.uint8)
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2
_CODES = byte_codes(seed=1, fold_case=True)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; the default is the word BPE file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word and keeps the ids of words it has seen.

    The tokenizer drops white space, lower-cases and never joins letters with punctuation, so
    the ids of a text are those of its words. Most words of a text have occurred before.
    Subclasses for other tokenizers say where texts may be cut and which bytes are alike.
    """

    codes = _CODES

    @staticmethod
    def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _units(data, offsets)

    def __init__(self, definition: str, most: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, keys: list[int], words: list[str]) -> None:
        new = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.slot.update(zip(keys, range(len(self.slot), len(self.slot) + len(keys)), strict=True))
        ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.uint32, ends[-1])])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the ``len(offsets)`` positions that separate the texts."""
        start, end = self.units(data, offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        total = prefix_sums(data, self.codes)
        value = (total[end] - total[start]) * powers(len(data) + 1, inverse_base())[start]
        unique, first, back = np.unique(mix(value + (end - start).astype(np.uint64)), return_index=True, return_inverse=True)
        if len(self.slot) + len(unique) > self.most:
            self.forget()
        keys = unique.tolist()
        missing = [i for i, key in enumerate(keys) if key not in self.slot]
        if missing:
            text = data.tobytes()
            self.learn([keys[i] for i in missing], [text[start[j] : end[j]].decode("utf-8", "replace") for j in first[missing]])
        slot = np.fromiter(map(self.slot.__getitem__, keys), np.int64, len(keys))[back]
        counts = self.starts[slot + 1] - self.starts[slot]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[slot] - ends + counts, counts)]
        return ids, np.append(0, ends)[np.searchsorted(start, offsets, side="left")]


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the words, cut also between ASCII letters and punctuation."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _CLASS[data]
    begins = kind > 0
    before, here = kind[:-1], kind[1:]
    begins[1:] &= (before == 0) | ((before + here == 3) & (before > 0) & (before < 3))
    row = offsets[1:-1]
    row = row[row < len(data)]
    begins[row] = kind[row] > 0
    start = np.flatnonzero(begins)
    stop = np.flatnonzero((kind > 0) & np.append(kind[1:] == 0, True)) + 1  # ends before white space
    stops = np.unique(np.concatenate([stop, start[1:][kind[start[1:] - 1] > 0]]))
    return start, stops


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenize_pieces(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces, in order.

    A document is its ids and ``end_id``; only documents longer than ``capacity`` are cut,
    into full pieces and a rest. A null or empty text is the end id alone. ``with_ids`` adds
    the ids as little-endian unsigned 32-bit integers in ``ids binary``.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                rows, pieces, starts, lengths, sums, kept = [], [], [], [], [], []
                for row in range(end - first):
                    own = np.append(ids[bounds[row] : bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity].tobytes()
                        rows.append(first + row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        kept.append(part if with_ids else None)
                arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
                arrays += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)] + [pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    found = documents(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )
    return found if with_ids else found.drop("ids")


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free places
    count = np.zeros(capacity + 1)
    count[0] = -0.5  # full sequences don't count: a perfect fit adds nothing
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        gaps = np.flatnonzero(count[length:capacity] > 0) + length
        gap = capacity
        if len(gaps):
            change = 2 * (count[gaps - length] - count[gaps] + 1)
            gap = int(gaps[change.argmin()])
        if gap == capacity:
            sequence[i] = used
            used += 1
        else:
            sequence[i] = open_bins[gap].pop()
            count[gap] -= 1
        offset[i] = capacity - gap
        if gap > length:
            open_bins[gap - length].append(int(sequence[i]))
            count[gap - length] += 1
    return sequence, offset


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: their place in the packed sequences.

    Offsets of a sequence are gapless from 0. Sequence ids are unique but not consecutive.
    ``pieces`` is read twice, so it should be a stored table.
    """
    prepare(spark)
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = place(group["length"].to_numpy(), capacity)
        number = group["pack_group"][0].as_py() if len(group) else 0
        return (
            group.drop_columns(["pack_group"])
            .append_column("sequence_id", pa.array(sequence + (number << 32), pa.int64()))
            .append_column("offset", pa.array(offset, pa.int64()))
        )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long")
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(pack, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its digest and its place."""
    return pack_pieces(spark, stored(spark, tokenize_pieces(spark, docs, tokenizer, capacity), "pieces"), capacity)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
