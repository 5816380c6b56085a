"""Quality rules: label every line as content or boilerplate, keep documents that are content.

A linear-chain conditional random field scores the labels of a document's lines together, so
a line is judged with its neighbours; Viterbi decoding finds the best labelling. A document
is kept if enough of its text is content. Two plain rules come first: documents with very
few words, and documents that repeat themselves, are rejected outright.

The field is fitted on a bounded sample of labelled documents. Labels are per document: in a
good one all lines are taken as content; in a poor one first all, and then those that the
field fitted so far finds unlike content, as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.runtime import documents, prepare
from feedforge.llm.textbytes import byte_codes, inverse_base, mix, powers, prefix_sums, shingle_hashes, slices, word_hashes, words

SYMBOLS = b"#*$%&|<>"
SAMPLE_DOCS = 1500  # labelled documents used for fitting, at most
SAMPLE_LINES = 50  # lines used of each, at most
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5

_CODES = byte_codes(seed=2)
_IS = np.zeros((5, 256), dtype=np.int64)  # symbols, capitals, digits, marks of emphasis, first bytes of characters
_IS[0][list(SYMBOLS)] = 1
_IS[1][65:91] = 1
_IS[2][48:58] = 1
_IS[3][list(b"!?")] = 1
_IS[4][:] = 1
_IS[4][0x80:0xC0] = 0
FEATURES = 10


@dataclass
class Slice:
    """Counts per document, and features per line, of one slice of a text column."""

    counts: dict[str, np.ndarray]
    line_row: np.ndarray
    features: np.ndarray
    weight: np.ndarray


def _sum_by(group: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(group, weights=values, minlength=n).astype(np.int64)


def _seen_before(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each ``(group, value)`` occurred before, and whether it occurs twice or more."""
    if not len(value):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((value, group))
    g, v = group[order], value[order]
    new = np.append(True, (g[1:] != g[:-1]) | (v[1:] != v[:-1]))
    number = np.cumsum(new) - 1
    again, repeated = np.zeros(len(value), bool), np.zeros(len(value), bool)
    again[order] = ~new  # lexsort is stable: the first of equals comes first in the text
    repeated[order] = np.bincount(number)[number] > 1
    return again, repeated


def measure(data: np.ndarray, offsets: np.ndarray) -> Slice:
    """Everything the rules and the field need to know of the texts in one slice."""
    rows = len(offsets) - 1
    start, end, row = words(data, offsets)
    hashes = word_hashes(data, start, end, _CODES)
    of_class = np.zeros((len(_IS), len(data) + 1), dtype=np.int64)
    for i, table in enumerate(_IS):
        np.cumsum(table[data], out=of_class[i, 1:])

    shingles, _ = shingle_hashes(hashes, row, WINDOW)
    at = np.flatnonzero(row[: max(0, len(row) - WINDOW + 1)] == row[WINDOW - 1 :]) if len(row) >= WINDOW else np.zeros(0, np.int64)
    _, repeated = _seen_before(row[at], shingles)
    cover = np.zeros(len(row) + 1, dtype=np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + WINDOW, -1)
    in_repeat = np.cumsum(cover)[:-1] > 0

    # Lines: each document starts one, and so does each line feed in it.
    feeds = np.flatnonzero(data == 10)
    line_start = np.concatenate([offsets[:-1], feeds + 1])
    line_row = np.concatenate([np.arange(rows), np.searchsorted(offsets, feeds, side="right") - 1])
    order = np.lexsort((line_start, line_row))
    line_start, line_row = line_start[order], line_row[order]
    last = np.append(line_row[1:] != line_row[:-1], True)
    line_end = np.where(last, offsets[line_row + 1], np.append(line_start[1:], 0) - 1)
    line_of_word = np.searchsorted(line_start, start, side="right") - 1
    n_lines = len(line_start)
    line_words = np.bincount(line_of_word, minlength=n_lines)
    total = prefix_sums(data, _CODES)
    length = line_end - line_start
    line_hash = mix((total[line_end] - total[line_start]) * powers(len(data) + 1, inverse_base())[line_start] + length.astype(np.uint64))
    worded = np.flatnonzero(line_words > 0)
    again = np.zeros(n_lines, bool)
    again[worded], _ = _seen_before(line_row[worded], line_hash[worded])

    chars = of_class[4][end] - of_class[4][start]
    in_class = of_class[:, line_end] - of_class[:, line_start]
    length = np.maximum(in_class[4], 1)
    per_word = np.maximum(line_words, 1)
    word_chars = _sum_by(line_of_word, chars, n_lines)
    features = np.stack(
        [
            np.ones(n_lines),
            np.log1p(line_words) / 4,
            line_words < 4,
            np.minimum(in_class[0] / per_word, 2),
            np.minimum(in_class[1] / length * 3, 2),
            np.minimum(in_class[2] / length * 3, 2),
            np.minimum(in_class[3] / per_word, 2),
            again,
            _sum_by(line_of_word, in_repeat, n_lines) / per_word,
            np.minimum(word_chars / per_word / 10, 2),
        ],
        axis=1,
    )
    keep = line_words > 0
    counts = {
        "n_words": np.bincount(row, minlength=rows),
        "word_chars": _sum_by(row, chars, rows),
        "n_symbols": of_class[0][offsets[1:]] - of_class[0][offsets[:-1]],
        "n_dup_lines": _sum_by(line_row, again, rows),
        "n_repeat_words": _sum_by(row, in_repeat, rows),
    }
    return Slice(counts, line_row[keep], features[keep], word_chars[keep])


def _sequences(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of each document, longest documents first."""
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    length = np.diff(np.append(first, len(row)))
    order = np.argsort(-length, kind="stable")
    return first[order], length[order]


def viterbi(features: np.ndarray, row: np.ndarray, weights: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """The best labelling (1 content, 0 boilerplate) of each document's lines, together."""
    score = features @ weights.T
    label = np.zeros(len(row), dtype=np.int64)
    first, length = _sequences(row)
    if not len(first):
        return label
    back = np.zeros((len(row), 2), dtype=np.int8)
    best = score[first].copy()
    for t in range(1, int(length[0])):  # all documents advance by one line at a time
        live = int(np.searchsorted(-length, -t, side="left"))
        ways = best[:live, :, None] + switch[None]
        back[first[:live] + t] = ways.argmax(axis=1)
        best[:live] = ways.max(axis=1) + score[first[:live] + t]
    state = best.argmax(axis=1)
    for t in range(int(length[0]) - 1, -1, -1):
        live = int(np.searchsorted(-length, -t, side="left"))
        at = first[:live] + t
        label[at] = state[:live]
        if t:
            state[:live] = back[at, state[:live]]
    return label


def fit_field(features: np.ndarray, row: np.ndarray, label: np.ndarray, steps: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Weights per label and scores per change of label, by maximum likelihood."""
    weights, switch = np.zeros((2, features.shape[1])), np.zeros((2, 2))
    first, length = _sequences(row)
    n, longest = len(first), int(length.max(initial=0))
    at = np.minimum(first[:, None] + np.arange(longest), len(row) - 1)
    real = np.arange(longest) < length[:, None]
    moments = [np.zeros_like(weights), np.zeros_like(switch), np.zeros_like(weights), np.zeros_like(switch)]
    truth = np.eye(2)[label]
    observed = truth.T @ features
    pairs = real[:, 1:]
    changes = np.einsum("nta,ntb->ab", truth[at[:, :-1]] * pairs[..., None], truth[at[:, 1:]])
    for step in range(1, steps + 1):
        score = features @ weights.T
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[at[:, 0]]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + switch[0], ahead[:, t - 1, 1:] + switch[1]) + score[at[:, t]]
        for t in range(longest - 2, -1, -1):
            later = score[at[:, t + 1]] + behind[:, t + 1]
            value = np.logaddexp(later[:, :1] + switch[:, 0], later[:, 1:] + switch[:, 1])
            behind[:, t] = np.where(pairs[:, t, None], value, 0)
        joint = ahead + behind
        norm = np.logaddexp(joint[..., 0], joint[..., 1])
        chance = np.exp(joint - norm[..., None])[real]
        expected = np.zeros((len(row), 2))
        expected[at[real]] = chance
        both = ahead[:, :-1, :, None] + switch + (score[at[:, 1:]] + behind[:, 1:])[:, :, None, :] - norm[:, 1:, None, None]
        moved = np.exp(np.where(pairs[..., None, None], both, -np.inf)).sum(axis=(0, 1))
        slopes = [(observed - expected.T @ features) / len(row) - 1e-4 * weights, (changes - moved) / len(row) - 1e-4 * switch]
        for i, (value, slope) in enumerate(zip((weights, switch), slopes, strict=True)):  # Adam
            moments[i] = 0.9 * moments[i] + 0.1 * slope
            moments[i + 2] = 0.99 * moments[i + 2] + 0.01 * slope**2
            value += 0.2 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(moments[i + 2] / (1 - 0.99**step)) + 1e-8)
    return weights, switch


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    switch: np.ndarray
    least_content: float

    def content_share(self, part: Slice, rows: int) -> np.ndarray:
        """Share of each document's word characters that stand in content lines."""
        label = viterbi(part.features, part.line_row, self.weights, self.switch)
        content = np.bincount(part.line_row, weights=part.weight * label, minlength=rows)
        return content / np.maximum(np.bincount(part.line_row, weights=part.weight, minlength=rows), 1)


# Used where there are no labels to fit on: symbols, capitals, emphasis and repetition are boilerplate.
_PLAIN = np.array([1.5, 1, -0.5, -4, -1.5, -1, -3, -3, -3, 0]) / 2
DEFAULT_MODEL = LineModel(np.stack([-_PLAIN, _PLAIN]), np.array([[0.5, -0.5], [-0.5, 0.5]]), 0.5)


def train(features: np.ndarray, row: np.ndarray, weight: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the field and the least content share. ``good`` is per document, ``row`` per line."""
    if not len(row) or good[row].all() or not good[row].any():
        return DEFAULT_MODEL
    label = good[row].astype(np.int64)
    for _ in range(3):
        weights, switch = fit_field(features, row, label)
        found = viterbi(features, row, weights, switch)
        label = np.where(good[row], 1, found)
    part = Slice({}, row, features, weight)
    share = LineModel(weights, switch, 0).content_share(part, len(good))
    present = np.unique(row)
    steps = np.linspace(0.05, 0.95, 19)
    # Of equally good limits the lowest: a document is kept in doubt.
    hits = [np.mean((share[present] >= s) == good[present]) for s in steps]
    return LineModel(weights, switch, float(steps[int(np.argmax(hits))]))


def fit_line_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on at most ``SAMPLE_DOCS`` documents with a label, chosen by a hash of their id.

    ``labels`` holds ``doc_id, quality``; rows with a null in either are ignored, and without
    both good and poor documents the default model is returned.
    """
    prepare(spark)
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    # The sample is bounded before texts are read for it.
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                part = measure(data, offsets)
                for i in range(end - first):
                    low, high = np.searchsorted(part.line_row, [i, i + 1])
                    high = min(high, low + SAMPLE_LINES)
                    values = np.column_stack([part.features[low:high], part.weight[low:high]]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first + i : first + i + 1], batch.column(2)[first + i : first + i + 1], pa.array([values], pa.list_(pa.float64()))],
                        ["doc_id", "quality", "lines"],
                    )

    texts = documents(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    rows = texts.mapInArrow(run, "doc_id long, quality int, lines array<double>").orderBy("doc_id").limit(SAMPLE_DOCS).collect()
    if not rows:
        return DEFAULT_MODEL
    lines = [np.asarray(r.lines).reshape(-1, FEATURES + 1) for r in rows]
    table = np.concatenate(lines)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in lines])
    return train(table[:, :FEATURES], row, table[:, FEATURES], np.array([r.quality > 0 for r in rows]))


def judge(spark: SparkSession, docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, the rules' verdict and the field's.

    ``base_failed``: fewer than 10 words, or over 20 percent of the words in five-word windows
    that the text repeats. ``kept``: not so, and the share of content is high enough. A null
    or empty text has no words and fails. Repeated rows are judged each.
    """
    prepare(spark)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                part = measure(data, offsets)
                count = part.counts
                failed = (count["n_words"] < MIN_WORDS) | (100 * count["n_repeat_words"] > MAX_REPEATED_PERCENT * count["n_words"])
                share = model.content_share(part, end - first)
                arrays = [batch.column(0).slice(first, end - first), *(pa.array(count[n], pa.int64()) for n in names)]
                arrays += [pa.array(failed), pa.array(~failed & (share >= model.least_content)), pa.array(share)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *names, "base_failed", "kept", "content_share"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean, content_share double"
    return documents(docs, id_col, text_col).mapInArrow(run, schema)


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the ``documents`` table, by a model fitted on its ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge(spark, docs, fit_line_model(spark, docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
