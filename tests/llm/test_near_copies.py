import random
import re

import pytest

from feedforge.llm.components import connected_components
from feedforge.llm.near_copies import near_copy_groups

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_brute_force(rows):
    """Component of each id, comparing every pair of shingle sets."""
    sets = {}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = {}
    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    for i, s in sets.items():
        met = {}
        for x in s:
            for j in where[x]:
                if j < i:
                    met[j] = met.get(j, 0) + 1
        for j, n in met.items():
            if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_documents():
    """Groups of copies with few or many changes, short texts, and a passage that many share."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "a b c d e", "A B\tC d\ne", "a b c d e f", "a b c d e f g h", "a b c d e f g h i", "É x y z w", "é x y z w"]
    for size, copies, edits in ((200, 90, 6), (120, 60, 4), (40, 30, 1), (12, 20, 1), (300, 5, 9), (80, 40, 3)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(edits + 1)):
                own[rng.randrange(size)] = word()
            texts.append(" ".join(own))
    passage = [word() for _ in range(60)]
    texts += [" ".join([word() for _ in range(rng.randrange(90))] + passage) for _ in range(80)]
    texts += [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(100)]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in near_copy_groups(spark, docs).collect()}
    wanted = by_brute_force(rows)
    assert found.keys() == wanted.keys()
    wrong = {i: (found[i], w) for i, w in wanted.items() if (found[i].n_shingles, found[i].component_id) != w}
    assert not wrong
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_groups_equal_brute_force_on_made_up_documents(spark):
    check(spark, made_up_documents())


def test_no_text_contained_in_another_is_missed_at_the_limit(spark):
    """Pairs with 75 of 100 shingles, in sketches that hold most of a text's shingles."""
    rng = random.Random(8)
    rows = []
    for i in range(0, 4000, 2):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(104)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:79]))]
    check(spark, rows)


def test_groups_equal_brute_force_on_a_table(spark, data_root):
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()])


def test_no_documents(spark):
    assert not near_copy_groups(spark, spark.createDataFrame([], "doc_id long, text string")).collect()


@pytest.mark.parametrize("edges", [[], [(1, 2), (2, 3), (9, 8), (3, 3), (2, 1)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 50)]])
def test_components(spark, edges):
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert found == root
