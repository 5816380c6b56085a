import hashlib
import random

import pytest

from feedforge.llm.prefix_trie import prefix_trie, two_fattest, with_end_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """All nodes, by listing every prefix of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = lambda node: [p for p in members if len(p) == len(node) + 1 and p[:-1] == node]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        rows.append((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children(prefix)),
            sum(not children(p) for p in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


def found_trie(spark, conversations, **options):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(r[c] for c in COLUMNS) for r in with_end_digests(prefix_trie(spark, turns, ids, **options)).collect())


@pytest.mark.parametrize("batch_turns", [1000, 40])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_prefixes_listed(spark, seed, batch_turns):
    """Made-up dialogues of few different turns, so that they branch and end at all depths."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice("ab"), rng.choice(["", "é", "yes"]))
    long = [turn() for _ in range(20)]
    conversations = {rng.randrange(30_000): [turn() for _ in range(rng.randrange(7))] for _ in range(60)}
    conversations |= {50_000 + i: long[: rng.randrange(21)] + [turn()] * (i % 2) for i in range(25)}
    conversations |= {60_000 + i: long for i in range(5)}
    assert found_trie(spark, conversations, batch_turns=batch_turns) == plain_trie(conversations)


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_nulls_repeats_and_order(spark):
    """A null turn comes first, null texts are empty, repeated rows count, rows without an id don't."""
    rows = [(1, 0, "u", "b"), (1, None, "u", None), (2, 5, "u", ""), (2, 9, "u", "b"), (2, 9, "u", "b"), (None, 1, "u", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(tuple(r[c] for c in COLUMNS) for r in with_end_digests(prefix_trie(spark, turns)).collect())
    assert found == plain_trie({1: [("u", ""), ("u", "b")], 2: [("u", ""), ("u", "b"), ("u", "b")]})


def test_empty_table_and_turnless_conversations(spark):
    assert found_trie(spark, {}) == []
    assert found_trie(spark, {4: [], 3: []}) == plain_trie({4: [], 3: []})
