import re
from collections import Counter

import numpy as np
import pytest

from feedforge.llm import line_quality as lq

WORD = re.compile("[^\x20\x09-\x0d]+")
# Made up for the test: repeats, symbols, blank and missing texts.
TEXTS = [None, "", " \n\t", "a", "", "a b c d e f a b c d e f g", "x y\nx y\n\n \nx y", "é# ç$ *\n<b> é#", "one\n\n\none", "w " * 40, "\n\nlast line\r\nlast line\r", "ab\n"]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def test_counts_equal_a_plain_reading(spark, data_root):
    rows = [(i, t, True) for i, t in enumerate(TEXTS)]
    rows += [(r.doc_id + 100, r.text, False) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    found = lq.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, kept boolean"), lq.DEFAULT_MODEL).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, _ in rows:
        r = by_id[i]
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
    assert not lq.judge(spark, spark.createDataFrame([], "doc_id long, text string"), lq.DEFAULT_MODEL).collect()


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    row = np.repeat([0, 1, 3, 4], [4, 1, 6, 4])
    features, weights, switch = rng.normal(size=(len(row), 3)), rng.normal(size=(2, 3)), rng.normal(size=(2, 2))
    label = lq.viterbi(features, row, weights, switch)
    for doc in np.unique(row):
        at = np.flatnonzero(row == doc)
        score = features[at] @ weights.T
        total = lambda ys: sum(score[i, y] for i, y in enumerate(ys)) + sum(switch[a, b] for a, b in zip(ys, ys[1:]))
        ways = [[(n >> i) & 1 for i in range(len(at))] for n in range(2 ** len(at))]
        assert total(label[at]) == pytest.approx(max(map(total, ways)))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = lq.fit_line_model(spark, docs, labels.where("doc_id % 3 > 0"))
    found = lq.judge(spark, docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", "kept").collect()
    good = [r.kept for r in found if r.quality == 1]
    poor = [not r.kept for r in found if r.quality == 0]
    print("kept of good", np.mean(good), "rejected of poor", np.mean(poor), model)
    assert np.mean(good) > 0.97 and np.mean(poor) > 0.9
