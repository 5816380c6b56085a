import hashlib
import random

import numpy as np
import pytest

from feedforge.llm import repeated_passages as rp
from feedforge.llm.textbytes import byte_codes, prefix_sums


def by_brute_force(rows):
    first, found = {}, {}
    texts = sorted((i, (t or "").encode()) for i, t in rows)
    for i, t in texts:
        for k in range(len(t) - 49):
            first.setdefault(t[k : k + 50], i)
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        found[i] = (len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return found


def made_up_documents():
    """Copies, shared passages at and just below the limit, and texts of one repeated letter."""
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice("ab é") for _ in range(n))
    passage, edge = some(400), "0123456789" * 5
    texts = [None, "", "short", edge, edge, edge[:-1], "x" + edge, edge + "y", edge[1:] + "z", "a" * 300, "b" + "a" * 200, "ab" * 90, "ba" * 70]
    texts += [some(rng.randrange(200)) + passage[rng.randrange(200) : 200 + rng.randrange(200)] + some(rng.randrange(99)) for _ in range(150)]
    texts += [passage] * 20 + [passage[:100] + some(1) + passage[101:] for _ in range(20)]
    texts += [some(rng.randrange(40)) + "Is on he. " * rng.randrange(8, 60) + some(rng.randrange(40)) for _ in range(40)]
    rng.shuffle(texts)
    return [(i * 2 - 40, t) for i, t in enumerate(texts)]


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, batch int")
    found = {r.doc_id: r for r in rp.remove_repeated_passages(spark, docs).collect()}
    wanted = by_brute_force(rows)
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in found.items()} == wanted


@pytest.mark.parametrize("batch_bytes", [4_000_000, 9_000])
def test_removal_equals_brute_force_on_made_up_documents(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(rp, "BATCH_BYTES", batch_bytes)
    check(spark, made_up_documents())


def test_removal_equals_brute_force_on_a_table(spark, data_root, monkeypatch):
    monkeypatch.setattr(rp, "BATCH_BYTES", 100_000)
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()])


def test_no_documents(spark):
    assert not rp.remove_repeated_passages(spark, spark.createDataFrame([], "doc_id long, text string")).collect()


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    data[1000:1200] = data[3000:3200]
    start, group = rng.permutation(3900)[:2000], np.sort(rng.integers(0, 9, 2000))
    order = rp.sort_suffixes(data, prefix_sums(data, byte_codes()), start, group)
    text = data.tobytes()
    keys = [(g, text[s : s + 50]) for g, s in zip(group, start[order], strict=True)]
    assert sorted(order) == list(range(2000)) and keys == sorted(keys)
    assert (group[order] == group).all()


def test_text_keeps_characters_whole(spark):
    # 25 two-byte letters repeat from the second byte of one on.
    docs = spark.createDataFrame([(1, "é" * 10 + "ü" * 30), (2, "x" + "ü" * 30 + "é")], "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in rp.remove_repeated_passages(spark, docs).collect()}
    assert kept == {1: "é" * 10 + "ü" * 30, 2: "xé"}
