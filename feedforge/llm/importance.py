"""Importance resampling of documents towards the word statistics of a target corpus.

Documents are drawn without replacement, the likelier the more their words and word pairs
resemble the target's. Each feature falls into one of ``buckets`` hash buckets; a bucket's
gain is the logarithm of how much more frequent it is in the target than in the documents. A
document's weight is its mean gain, and Gumbel noise on top of it turns "the k highest scores"
into a draw by weight.

Two passes read the texts: one counts the buckets of the whole corpus, one looks up the gains,
an array of fixed size, for all features of many documents at once. The k highest scores are
found without sorting the corpus: a quantile sketch proposes a bracket around the cutoff, exact
counts of the scores outside it confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.runtime import documents, prepare, stored
from feedforge.llm.textbytes import utf8, words

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
PART_BYTES = 1_000_000
MARGIN = 0.002

# Words consist of ASCII digits and letters and of everything beyond ASCII.
_OUTSIDE = np.ones(256, dtype=bool)
_OUTSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLED = 128  # longer words are hashed one at a time
_ONES = np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What CRC-32 makes of a byte, of a byte with n bytes after it, of n zeros, and of a state n bytes later.

    CRC-32 is linear: the checksum of a word is the XOR of what its bytes contribute.
    """
    byte = np.arange(256, dtype=np.uint32)
    step = byte.copy()
    for _ in range(8):
        step = np.where(step & 1, np.uint32(0xEDB88320) ^ (step >> np.uint32(1)), step >> np.uint32(1))
    further = lambda state: step[state & np.uint32(0xFF)] ^ (state >> np.uint32(8))
    after, moved = [step], [np.stack([byte << np.uint32(8 * k) for k in range(4)])]
    for _ in range(_TABLED):
        after.append(further(after[-1]))
        moved.append(further(moved[-1]))
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(_TABLED + 1)], dtype=np.uint32)
    return step, np.stack(after), zeros, np.stack(moved)


def feature_hashes(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of each word, of each word after the one before it and a space, and states to go on with.

    ``before`` holds the state of the word that precedes the first one. The last result is the
    CRC-32 of each word with a space after it, which is that state.
    """
    step, after, zeros, moved = _crc_tables()
    size = end - start
    tabled = np.minimum(size, _TABLED)  # of long words this hashes a part; they are mended below
    ends = np.cumsum(tabled)
    back = np.repeat(ends, tabled) - 1 - np.arange(ends[-1])
    at = np.repeat(start + tabled, tabled) - 1 - back
    single = np.bitwise_xor.reduceat(after[back, data[at]], ends - tabled) ^ zeros[tabled]
    long = np.flatnonzero(size > _TABLED).tolist()
    for i in long:
        single[i] = zlib.crc32(data[start[i] : end[i]])
    spaced = single ^ _ONES
    spaced = step[(spaced ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (spaced >> np.uint32(8)) ^ _ONES
    first = np.append(before, spaced[:-1])
    double = single.copy()
    for k in range(4):
        double ^= moved[tabled, k, (first >> np.uint32(8 * k)) & np.uint32(0xFF)]
    for i in long:
        double[i] = zlib.crc32(data[start[i] : end[i]], int(first[i]))
    return single, double, spaced


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of parts of about ``PART_BYTES`` bytes; no word lies in two of them."""
    first = 0
    while first < len(data):
        end, reach = min(first + PART_BYTES, len(data)), 4096
        while end < len(data):
            found = np.flatnonzero(_OUTSIDE[data[end : end + reach]])
            row = offsets[np.searchsorted(offsets, end)]  # a text's end is a word's end
            if len(found) or row <= end + reach:
                end = int(min(row, end + found[0] if len(found) else row))
                break
            end, reach = min(end + reach, len(data)), 2 * reach
        yield first, end
        first = end


def features(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part of the texts: row and bucket of its words, row and bucket of its word pairs."""
    data, offsets = utf8(column)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    last_row, state = -1, np.zeros(1, np.uint32)
    for first, end in _parts(data, offsets):
        part = _LOWER[data[first:end]]
        start, stop, row = words(part, np.clip(offsets - first, 0, len(part)), _OUTSIDE)
        if not len(start):
            continue
        single, double, spaced = feature_hashes(part, start, stop, state)
        paired = np.append(last_row, row[:-1]) == row
        yield row, single % np.uint32(buckets), row[paired], double[paired] % np.uint32(buckets)
        last_row, state = row[-1], spaced[-1:]


def bucket_counts(spark: SparkSession, docs: DataFrame, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one count per bucket."""
    prepare(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, single, _, double in features(batch.column(0), buckets):
                total += np.bincount(single, minlength=buckets) + np.bincount(double, minlength=buckets)
        there = np.flatnonzero(total)
        for i in range(0, len(there), 1000):
            some = there[i : i + 1000]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], ["bucket", "n"])

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = [
        float((t + 1) * (s_all + n)) / float((s + 1) * (t_all + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def importance_scores(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row, a higher score being drawn first.

    A null or empty text has no features and weight 0, as has a text without words. Rows without
    an id share one noise value; repeated rows get equal scores. Other columns are ignored.
    """
    prepare(spark)
    gains = bucket_gains(bucket_counts(spark, docs, buckets, text_col), bucket_counts(spark, target, buckets, target_text_col))
    shared = spark.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            counts, pairs, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for row, single, pair_row, double in features(batch.column(1), buckets):
                counts += np.bincount(row, minlength=n)
                pairs += np.bincount(pair_row, minlength=n)
                # Sums of a part stay far below 2^53, so they are exact in doubles.
                total += np.bincount(row, gain[single], n).astype(np.int64) + np.bincount(pair_row, gain[double], n).astype(np.int64)
            weight = total // np.maximum(counts + pairs, 1)
            score = weight + np.array([noise(i, seed) for i in batch.column(0).to_pylist()], np.int64)
            columns = [batch.column(0), *(pa.array(x) for x in (counts, counts + pairs, weight, score))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    return documents(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long, score long"
    )


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows numbered from 1 by falling score, then by id.

    A row's number is that of the rows with higher scores and its place among its equals. Scores
    are whole thousandths and carry noise, so there are some ten thousand different ones however
    many rows there are, and none is shared by more than about one row in 2700.
    """
    higher = F.sum("equals").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy("score").agg(F.count("*").alias("equals")).select("score", F.coalesce(higher, F.lit(0)).alias("higher"))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    return rows.withColumn("place", place).join(offsets, "score").withColumn("rank", F.col("higher") + F.col("place")).drop("higher", "place")


def find_cutoff(scores: DataFrame, drawn: int, of: int, margin: float = MARGIN) -> tuple[int, int | None]:
    """Score and id of the row that ends the ``drawn`` highest of ``of`` rows, 0 < drawn <= of."""
    while True:
        middle = 1 - drawn / of
        ends = F.percentile_approx("score", [max(0.0, middle - margin), min(1.0, middle + margin)], 10_000)
        low, high = scores.agg(ends.alias("ends")).first()["ends"]
        if margin >= 1:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, from_low = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < drawn <= from_low:
            bracket = scores.where(F.col("score").between(low, high))
            last = _ranked(bracket).where(F.col("rank") == drawn - above).first()
            return last["score"], last["doc_id"]
        margin *= 8


def draw(spark: SparkSession, scores: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows of ``importance_scores`` with ``rank``, 1 for the first drawn, null if not drawn.

    ``percent`` of the documents with ``least_words`` words are drawn, rounded down. Equal scores
    go by the smaller id; rows that agree in both are interchangeable, and no more are drawn than
    asked for. ``scores`` is read several times, so it should be a stored table.
    """
    eligible = scores.where(F.col("n_words") >= least_words)
    of = eligible.count()
    drawn = percent * of // 100
    if not drawn:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = find_cutoff(eligible.select("score", "doc_id"), drawn, of)
    by_id = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") <= doc_id, F.lit(False))
    inside = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & by_id))
    ranked = _ranked(scores.where(inside)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scores.where(~inside).withColumn("rank", F.lit(None).cast("long")))


def documents_drawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the ``documents`` table, drawn towards the texts of ``benchmark``."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    scores = stored(spark, importance_scores(spark, docs, target), "scores")
    return draw(spark, scores).select("doc_id", "n_features", "weight", "score", "rank")
