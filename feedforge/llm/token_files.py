"""Token ids on disk: compressed documents that can be read one at a time.

A folder of token files holds the documents in ascending order of their ids:

- ``dictionary/``: one file, a Zstandard dictionary trained on the ids of short documents. It is
  what makes a document of a few hundred ids small although each is compressed alone.
- ``shards/``: files of about ``FILE_BYTES``. In each, the documents' Zstandard frames come first,
  then the index (``INDEX``, a row per document), then the trailer (``TRAILER``) with the number of
  documents and the SHA-256 of the dictionary that the frames need. A frame holds the document's
  ids as little-endian unsigned 32-bit integers. A line feed follows each frame, the dictionary
  and the trailer; offsets and sizes allow for it.

To read one document, a reader needs the trailer, the index and one frame (:func:`read_document`).
Spark writes and commits the files, so they can lie on any storage that Spark reaches, and a lost
executor leaves no half-written file. Texts are encoded where they are read; only frames travel.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.packing import WordEncoder
from feedforge.llm.runtime import documents, prepare, stored
from feedforge.llm.textbytes import SLICE_BYTES, byte_codes, slices
from feedforge.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
LEVEL = 3
FILE_BYTES = 16_000_000
DICTIONARY_BYTES = 64_000
SAMPLE_DOCUMENTS = 1000  # the dictionary is trained on this many texts ...
SAMPLE_TEXT_BYTES = 16_000  # ... of at most this length, as long texts don't need it
CACHED_UNITS = 600_000

INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("size", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])
TRAILER = np.dtype([("documents", "<u8"), ("dictionary_sha256", "V32")])

# Byte classes for cutting texts: 0 white space, 1 letters, 2 punctuation but the apostrophe
# (which starts "'s"), 3 all else, the bytes of other than ASCII characters among them.
_CLASS = np.full(256, 3, dtype=np.uint8)
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; the default is the byte-level BPE file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class UnitEncoder(WordEncoder):
    """Encodes texts of a byte-level BPE unit by unit; a unit is a word with the white space before it.

    No token goes from a visible character on to white space, or from letters on to punctuation.
    """

    codes = byte_codes(seed=2)

    @staticmethod
    def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the units; they cover the texts without a gap."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        kind = _CLASS[data]
        before, here = kind[:-1], kind[1:]
        begins = np.append(True, ((here == 0) & (before > 0)) | ((before + here == 3) & (before > 0) & (here > 0)))
        # Three-byte characters and those after the byte C2 may be white space themselves.
        lead = np.append(np.zeros(1, np.uint8), data[:-2])
        begins[1:] &= (data[:-1] < 0x80) | ((lead > 0xC2) & (lead < 0xE0))
        row = offsets[1:-1]
        begins[row[row < len(data)]] = True
        start = np.flatnonzero(begins)
        return start, np.append(start[1:], len(data))


    def encode_long(self, data: np.ndarray, part: int = SLICE_BYTES) -> np.ndarray:
        """Ids of one text, a part at a time, so that memory doesn't follow its length."""
        found, first = [], 0
        while first < len(data):
            size = part
            while True:
                window = data[first : first + size]
                starts, _ = self.units(window, np.array([0, len(window)]))
                if first + size >= len(data):
                    cut = len(window)
                    break
                if len(starts) > 1:
                    cut = int(starts[-1])
                    break
                size *= 2  # all one unit so far
            found.append(self.encode(data[first : first + cut], np.array([0, cut]))[0])
            first += cut
        return np.concatenate(found) if found else np.zeros(0, np.uint32)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> UnitEncoder:
    return UnitEncoder(definition, CACHED_UNITS)


def _documents_ids(texts: pa.Array, encoder: UnitEncoder, end_id: int) -> Iterator[tuple[int, bytes]]:
    """Number and bytes of ids of each text, the end id among them."""
    end = np.uint32(end_id).astype("<u4").tobytes()
    for _, _, data, offsets in slices(texts):
        if len(offsets) == 2:
            ids = encoder.encode_long(data)
            bounds = np.array([0, len(ids)])
        else:
            ids, bounds = encoder.encode(data, offsets)
        ids = ids.astype("<u4", copy=False)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield last - first + 1, ids[first:last].tobytes() + end


def train_dictionary(spark: SparkSession, docs: DataFrame, definition: str, end_id: int = END_ID) -> bytes:
    """A dictionary for the ids of short texts, from a sample by the hashes of their ``doc_id``.

    ``docs`` has ``doc_id, text``. With too little to learn from, the sample itself serves as
    dictionary.
    """
    size = F.octet_length("text")
    short = docs.where((size > 0) & (size <= SAMPLE_TEXT_BYTES))
    some = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, short.count() // SAMPLE_DOCUMENTS))) == 0
    texts = short.where(some).select("text").limit(2 * SAMPLE_DOCUMENTS).toArrow()["text"].combine_chunks()
    sample = [ids for _, ids in _documents_ids(texts, _encoder(definition), end_id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[-DICTIONARY_BYTES:]


def _compression(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None


def compress_documents(spark: SparkSession, docs: DataFrame, definition: str, dictionary: bytes, end_id: int = END_ID) -> DataFrame:
    """``doc_id, n_tokens, frame`` of every ``doc_id, text``: its ids and ``end_id``, compressed alone."""
    prepare(spark)
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        encoder, trained = _encoder(definition), _compression(dictionary)
        if trained:
            trained.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
        for batch in batches:
            counts, frames = [], []
            for count, ids in _documents_ids(batch.column(1), encoder, end_id):
                counts.append(count)
                frames.append(compressor.compress(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())], ["doc_id", "n_tokens", "frame"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, frame binary")


def _write_raw(records: DataFrame, path: str) -> None:
    """One file per partition with the bytes of its one binary column, a line feed after each row."""
    records.toDF("record").select(F.col("record").cast("string")).write.options(lineSep="\n", compression="none").text(path)


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("shard")
    return spark.read.format("binaryFile").load(path).where("length > 0").select(part, "content")


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode all documents and write them to the new folder ``path``, in order of their ids.

    A null or empty text is the end id alone. Rows without an id come first and can only be
    read in sequence; rows that share an id are all kept. Other columns are ignored.
    """
    docs = documents(docs, id_col, text_col)
    definition = tokenizer_json(tokenizer)
    dictionary = train_dictionary(spark, docs, definition, end_id)
    frames = stored(spark, compress_documents(spark, docs, definition, dictionary, end_id), "frames")
    digest = hashlib.sha256(dictionary).digest()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["record"])
        index, offset = [np.zeros(0, INDEX)], 0
        for batch in batches:
            ids, part = batch.column(0), np.zeros(len(batch), INDEX)
            size = np.array([len(x.as_buffer()) for x in batch.column(2)], np.int64)
            part["doc_id"], part["has_id"] = ids.fill_null(0), ids.is_valid().to_numpy(zero_copy_only=False)
            part["n_tokens"], part["size"] = batch.column(1), size
            part["offset"] = offset + np.cumsum(size + 1) - size - 1
            offset += int((size + 1).sum())
            index.append(part)
            yield pa.RecordBatch.from_arrays([batch.column(2)], ["record"])
        whole = np.concatenate(index)
        if len(whole):
            yield row([whole.tobytes() + np.array([(len(whole), digest)], TRAILER).tobytes()])

    files = max(1, -(-(frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0) // file_bytes))
    order = [F.asc("doc_id"), F.xxhash64("frame")]  # many rows with one id may go to several files
    _write_raw(frames.repartitionByRange(files, *order).sortWithinPartitions(*order).mapInArrow(lay_out, "record binary"), f"{path}/shards")
    _write_raw(spark.createDataFrame([(bytearray(dictionary),)], "record binary").coalesce(1), f"{path}/dictionary")


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary of a folder of token files."""
    return bytes(_read_raw(spark, f"{path}/dictionary").first()["content"])[:-1]


def _index(content: bytes, dictionary: bytes) -> np.ndarray:
    """The index at the end of a file's last bytes; fails if the frames need another dictionary."""
    trailer = np.frombuffer(content[-TRAILER.itemsize - 1 : -1], TRAILER)[0]
    if trailer["dictionary_sha256"].tobytes() != hashlib.sha256(dictionary).digest():
        raise ValueError("the token file was written with another dictionary")
    end = len(content) - TRAILER.itemsize - 1
    return np.frombuffer(content[end - int(trailer["documents"]) * INDEX.itemsize : end], INDEX)


def read_document(file: BinaryIO, doc_id: int, dictionary: bytes) -> np.ndarray | None:
    """The ids of one document from an open token file, reading only its index and one frame."""
    file.seek(-TRAILER.itemsize - 1, os.SEEK_END)
    tail = TRAILER.itemsize + 1 + int(np.frombuffer(file.read(TRAILER.itemsize), TRAILER)[0]["documents"]) * INDEX.itemsize
    file.seek(-tail, os.SEEK_END)
    index = _index(file.read(), dictionary)
    index = index[index["has_id"] == 1]
    at = np.searchsorted(index["doc_id"], doc_id)
    if at == len(index) or index["doc_id"][at] != doc_id:
        return None
    file.seek(int(index["offset"][at]))
    frame = file.read(int(index["size"][at]))
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_compression(dictionary)).decompress(frame), "<u4")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``shard, start, doc_id, n_tokens, ids`` of every document in the folder.

    ``start`` counts the ids before the document in its file; files are numbered in the order
    of the documents. ``ids`` are little-endian unsigned 32-bit integers.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(read_dictionary(spark, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_compression(shared.value))
        for batch in batches:
            for shard, content in zip(batch.column(0), batch.column(1), strict=True):
                data = memoryview(content.as_buffer())
                index = _index(data, shared.value)
                start = np.cumsum(index["n_tokens"]) - index["n_tokens"]
                group = start // np.uint64(1_000_000)
                for rows in np.split(np.arange(len(index)), np.flatnonzero(np.diff(group)) + 1):
                    part = index[rows]
                    ids = [decompressor.decompress(data[a : a + n]) for a, n in zip(part["offset"].tolist(), part["size"].tolist(), strict=True)]
                    columns = [
                        pa.array(np.full(len(rows), shard.as_py()), pa.int64()),
                        pa.array(start[rows].astype(np.int64)),
                        pa.array(part["doc_id"], pa.int64(), mask=part["has_id"] == 0),
                        pa.array(part["n_tokens"].astype(np.int64)),
                        pa.array(ids, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "start", "doc_id", "n_tokens", "ids"])

    return _read_raw(spark, f"{path}/shards").mapInArrow(run, "shard long, start long, doc_id long, n_tokens long, ids binary")


def with_corpus_start(rows: DataFrame) -> DataFrame:
    """``start`` counted from the first file instead of from each file's own beginning.

    ``rows`` is read twice, so it should be a stored table. One small row per file is summed up.
    """
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(files, "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table written as token files, and what they hold when read back."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    held = read_token_files(spark, path).select("shard", "start", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_corpus_start(stored(spark, held, "held")).select("doc_id", "start", "n_tokens", "ids_crc32")
