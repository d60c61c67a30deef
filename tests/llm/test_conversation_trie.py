"""The trie of conversations against one built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from tendero.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def nodes_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), sum(all(m[:len(n)] != n or m == n for m in below) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(out)


def found(spark, conversations, **options) -> list[tuple]:
    rows = [(c, n if n else None, *turn, 1) for c, said in conversations.items() for n, turn in enumerate(said)]
    silent = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), silent, **options).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in got)


# The turns are made up for the test. A sketch of few cells takes most beginnings for shared.
@pytest.mark.parametrize("cells", [64, 1 << 23])
def test_same_as_plain_trie(spark, many_ranges, cells):
    rng = np.random.default_rng(8)
    said = [("user", "Hi"), ("assistant", "Hi"), ("user", "é?"), ("", ""), ("user", "Hi" * 50)]
    conversations = {c: [said[n] for n in rng.integers(0, 5, rng.integers(0, 6))] for c in range(120)}
    conversations |= {c: [said[0]] * 3 for c in range(500, 900)} | {1000: [said[1]] * 60, 1001: [said[1]] * 60, -4: [said[1]] * 59}
    assert found(spark, conversations, cells=cells) == nodes_of(conversations)


def test_missing_parts_and_repeated_rows(spark):
    rows = [(1, None, None, "a", 0), (1, 1, "user", None, 0), (1, 1, "user", None, 0), (2, 3, "", "a", 0), (None, 1, "user", "lost", 0)]
    turns = spark.createDataFrame(rows, TURNS)
    want = nodes_of({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})
    assert sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(turns).collect()) == want
    assert prefix_trie(turns.where("false")).count() == 0
