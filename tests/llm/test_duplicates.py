"""Exact and near duplicates against comparisons of every pair."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from tendero.llm import simhash
from tendero.llm.common import document_texts
from tendero.llm.components import connected_components
from tendero.llm.exact_dedup import exact_duplicates
from tendero.llm.simhash import fingerprint, near_duplicates


def test_exact_groups(odd_docs):
    docs = document_texts(odd_docs)
    members: dict[str, list[int]] = {}
    for r in docs.collect():
        members.setdefault(r["text"], []).append(r["doc_id"])
    found = exact_duplicates(docs, with_digest=True).collect()
    want = {i: (max(g), len(g), i == max(g)) for g in members.values() for i in g}
    assert len(found) == docs.count()
    assert all((r["keep_id"], r["group_size"], r["kept"]) == want[r["doc_id"]] for r in found)
    assert len({r["digest"] for r in found}) == len(members)


def test_empty_tables(no_docs):
    assert exact_duplicates(document_texts(no_docs)).count() == 0
    assert near_duplicates(document_texts(no_docs)).count() == 0


def majority(text: str, width: int) -> int:
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + width]), 42) for k in range(max(1, len(words) - width + 1))]
    value = sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups_by_pairs(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= distance or ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= distance:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_groups(odd_docs):
    docs = document_texts(odd_docs)
    prints = {r["doc_id"]: majority(r["text"], 3) for r in docs.collect()}
    assert all(fingerprint(r["text"], 3) == prints[r["doc_id"]] for r in docs.collect())
    unsigned = {i: v % (1 << 64) for i, v in prints.items()}
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert found == groups_by_pairs(unsigned, 3)


@pytest.mark.parametrize("joined", [2, 32])
def test_dense_blocks(spark, monkeypatch, joined):
    """Many fingerprints that share their blocks, compared in squares."""
    monkeypatch.setattr(simhash, "JOINED_AT_MOST", joined)
    monkeypatch.setattr(simhash, "FINGERPRINTS_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(-2**63, 2**63 - 1, 4)]
    near = [v ^ sum(1 << int(b) for b in rng.integers(0, 62, 5)) for v in values for _ in range(25)]
    prints = dict(enumerate(dict.fromkeys(values + near)))
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in prints.values()], "fingerprint long"), 3)
    number = {v: i for i, v in prints.items()}
    found = {frozenset((number[r["a"]], number[r["b"]])) for r in links.collect()}
    group = {i: i for i in prints}
    for pair in found:
        old, new = max(group[i] for i in pair), min(group[i] for i in pair)
        group = {k: new if g == old else g for k, g in group.items()}
    assert group == groups_by_pairs({i: v % (1 << 64) for i, v in prints.items()}, 3)


def test_components_of_chain_and_star(spark):
    links = [(n, n + 1) for n in range(0, 40)] + [(100, n) for n in range(101, 160)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 160)}
