"""Token counts of the sections of a document, from one encoding of the whole document.

Counting each section by itself gives other tokens than the document has, since tokens can
run across a boundary. Here a document is encoded once, the ids' byte lengths give every
token its span, and the spans are joined to the sections they start in.

Rule for tokens across a boundary: with ``rule="start"`` a token counts for the section
that holds its first character, with ``rule="end"`` for the one that holds its last. The
counts of a document's sections therefore always add up to its token count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.byte_tokens import encode, encoding, rank_bytes
from feedforge.llm.runtime import prepare

RESULT = "doc_id long, section int, start long, n_chars long, n_tokens long"


def token_starts(ids: list[int], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each token's first and last byte."""
    ends = np.cumsum(lengths[np.asarray(ids, dtype=np.int64)]) if ids else np.zeros(0, np.int64)
    return ends - (lengths[np.asarray(ids, dtype=np.int64)] if ids else 0), ends - 1


def line_starts(text: str) -> list[int]:
    """Character positions at which the lines of a text start; a line keeps its line feed."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return starts


def attribute(text: str, ids: list[int], starts: list[int], lengths: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens per section, given the character positions at which sections start."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character
    bounds = first_bytes[np.asarray(starts)]
    first, last = token_starts(ids, lengths)
    section = np.searchsorted(bounds, first if rule == "start" else last, side="right") - 1
    return np.bincount(section, minlength=len(starts))


def count_section_tokens(
    spark: SparkSession,
    docs: DataFrame,
    ranks: str | None = None,
    rule: str = "start",
    starts_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per section: ``doc_id, section, start, n_chars, n_tokens``.

    Sections are the lines of the text, or start at the increasing character positions in
    ``starts_col`` (an array<int> column whose first entry is 0). A null or empty text has
    one empty section. Repeated rows are counted each; columns not named are ignored.
    """
    if rule not in ("start", "end"):
        raise ValueError(f"rule must be 'start' or 'end', not {rule!r}")
    prepare(spark)
    shared = spark.sparkContext.broadcast(rank_bytes(ranks))
    starts = F.col(starts_col).cast("array<int>") if starts_col else F.lit(None).cast("array<int>")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), starts.alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        lengths = np.array([len(tokenizer.decode_single_token_bytes(i)) for i in range(tokenizer.n_vocab)])
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch, rows = whole.slice(at, 512), []
                for doc_id, text, given in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                    text = text or ""
                    begins = given or line_starts(text)
                    tokens = attribute(text, encode(tokenizer, text), begins, lengths, rule)
                    sizes = np.diff([*begins, len(text)])
                    rows.append((doc_id, begins, sizes, tokens))
                per_doc = [len(r[1]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), per_doc))),
                        pa.array(np.concatenate([np.arange(n) for n in per_doc]), pa.int32()),
                        pa.array(np.concatenate([r[1] for r in rows]), pa.int64()),
                        pa.array(np.concatenate([r[2] for r in rows]), pa.int64()),
                        pa.array(np.concatenate([r[3] for r in rows]), pa.int64()),
                    ],
                    ["doc_id", "section", "start", "n_chars", "n_tokens"],
                )

    return source.mapInArrow(run, RESULT)


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of the ``documents`` table."""
    return count_section_tokens(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
