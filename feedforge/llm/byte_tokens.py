"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

The rank file is read once where the job is started and broadcast (under 1 MB); executors
need no copy of it. Long texts are encoded in pieces, cut only where the split pattern
cannot match across, so the ids equal those of the whole text while the regular
expression never runs over an unbounded string. White space can't be cut, and the pattern
fails on very long runs of it; their one or two matches are known, so they are encoded as such.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from feedforge.llm.runtime import documents, prepare

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 50_000

# No match of the pattern goes from a visible character on to white space, and none looks
# ahead from there, so a text may be cut between the two.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


# A run of white space is one match, but before a visible character its last one is apart.
_LONG_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def rank_bytes(path: str | None = None) -> bytes:
    """The rank file's content; the default is the multilingual file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer without special tokens, built once per worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def encode(tokenizer: tiktoken.Encoding, text: str, piece: int = PIECE_CHARS) -> list[int]:
    """Ids of the whole text, encoded piece by piece if it is long."""
    if len(text) <= piece:
        return tokenizer.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for white in _LONG_WHITE.finditer(text):
        ids += _encode_pieces(tokenizer, text[start : white.start()], piece)
        start = white.end() - (white.end() < len(text))
        ids += tokenizer._encode_single_piece(text[white.start() : start])
    return ids + _encode_pieces(tokenizer, text[start:], piece)


def _encode_pieces(tokenizer: tiktoken.Encoding, text: str, piece: int) -> list[int]:
    ids: list[int] = []
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + piece)
        end = cut.start() if cut else len(text)
        ids += tokenizer.encode_ordinary(text[start:end])
        start = end
    return ids


def encode_documents(
    spark: SparkSession, docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, ids array<int>`` of every row; a null or empty text has no ids.

    Repeated rows and null ids are encoded like any others; other columns are ignored.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(rank_bytes(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [encode(tokenizer, text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(spark: SparkSession, encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, data binary``: the raw bytes of ``doc_id, ids`` rows, valid UTF-8 or not."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(rank_bytes(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        for batch in batches:
            data = [tokenizer.decode_bytes(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, data binary")


def round_trip_digests(
    spark: SparkSession, docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both instead of the data.

    ``n_tokens`` counts the ids, ``ids_sha256`` is of the decimal ids joined by commas and
    ``decoded_sha256`` of the decoded bytes, so a corpus can be compared with another
    encoder's output, or with its own texts, without moving ids. Rows as in
    :func:`encode_documents`.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(rank_bytes(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        decimal = [str(i) for i in range(tokenizer.n_vocab)]
        for batch in batches:
            counts, of_ids, of_bytes = [], [], []
            for text in batch.column(1):
                ids = encode(tokenizer, text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(tokenizer.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def documents_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the ``documents`` table."""
    return round_trip_digests(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
