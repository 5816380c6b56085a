import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from feedforge.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lower)
    return found, found + [f"{a} {b}" for a, b in zip(found, found[1:])]


def plain_draw(docs, target, percent, least):
    """The same draw in plain Python: (doc_id, n_features, weight, score, rank) per row."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for x in texts for f in plain_features(x)[1]) for texts in ([d[1] for d in docs], target))
    s_all, t_all = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    rows = []
    for doc_id, text in docs:
        found, feats = plain_features(text)
        weight = sum(gain(bucket(f)) for f in feats) // len(feats) if feats else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(feats), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(found)])
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


def made_up_documents():
    """Invented texts, odd ones among them."""
    docs = [(i, " ".join(f"w{(i * 7 + j * j) % 90}" for j in range(5 + i % 40))) for i in range(300)]
    odd = [None, "", "!?", "one", "Ünï ÇÖDE x" * 9, "z" * 5000 + " " + "é" * 300 + " end", "A" * 127 + " " + "B" * 128 + " " + "C" * 129]
    return docs + [(1000 + i, text) for i, text in enumerate(odd)]


@pytest.mark.parametrize("part", [importance.PART_BYTES, 1000, 50])
def test_long_texts_are_read_in_parts(monkeypatch, part):
    monkeypatch.setattr(importance, "PART_BYTES", part)
    docs = made_up_documents()
    found = Counter()
    for row, single, pair_row, double in importance.features(pa.array([t for _, t in docs]), 10_000):
        found.update(zip(row.tolist(), single.tolist()))
        found.update(zip(pair_row.tolist(), double.tolist()))
    assert found == Counter((i, zlib.crc32(f.encode()) % 10_000) for i, (_, t) in enumerate(docs) for f in plain_features(t)[1])


def test_draw_equals_plain_python(spark):
    docs, target = made_up_documents(), ["w1 w2 w3 w4", "w8 w9", None]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank int")
    scores = importance.importance_scores(spark, table, spark.createDataFrame([(t,) for t in target], "text string")).cache()
    found = importance.draw(spark, scores).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, found), key=str) == plain_draw(docs, target, 25, 20)


def test_cutoff_is_exact_when_the_bracket_is_too_narrow(spark):
    rows = [(i % 7 * (i % 3), i) for i in range(1000)]
    scores = spark.createDataFrame(rows, "score long, doc_id long").cache()
    in_order = sorted(rows, key=lambda r: (-r[0], r[1]))
    for drawn in (1, 250, 999, 1000):
        assert importance.find_cutoff(scores, drawn, 1000, margin=0.0) == in_order[drawn - 1]


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text)] * 6 + [(None, text)] * 2, "doc_id long, text string")
    scores = importance.importance_scores(spark, docs, docs).cache()
    ranks = [r["rank"] for r in importance.draw(spark, scores, percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4]
    assert ranks.count(None) == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw(spark, importance.importance_scores(spark, docs, docs)).count() == 0
