"""Encoding against the tokenizers library, and packing."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tendero.llm import packing
from tendero.llm.bpe import Codec, decode_ids, encode_texts, tokenizer_rules
from tendero.llm.common import document_texts
from tendero.llm.packing import best_fit, improve, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_every_european_letter(library):
    with open(FILE, encoding="utf-8") as f:
        codec = Codec(f.read())
    for start in range(1, 0x530, 61):
        text = "".join(map(chr, range(start, start + 61)))
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    for text in ("aaaaaaa aaaa", "it's WE'LL 12³", "日本語 😀😀", "a\x1cb\x85c　d", "x<|endoftext|>y"):
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip(odd_docs, library):
    rules = tokenizer_rules(odd_docs.sparkSession)
    ids = odd_docs.select("text", encode_texts(F.col("text"), rules).alias("ids"))
    for r in ids.select("text", "ids", decode_ids(F.col("ids"), rules).alias("decoded")).collect():
        want = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_packing(odd_docs, no_docs, library):
    rules = tokenizer_rules(odd_docs.sparkSession)
    docs = document_texts(odd_docs)
    rows = pack_documents(docs, rules, 128).collect()
    want = []
    for r in docs.collect():
        ids = np.array([*library.encode(r["text"], add_special_tokens=False).ids, 0], "<u4")
        want += [(r["doc_id"], n, at, min(128, len(ids) - at), zlib.crc32(ids[at:at + 128].tobytes()))
                 for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(x[1] for x in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 128
    # No two sequences could be joined into one.
    fills = sorted(sum(p[1] for p in places) for places in sequences.values())
    assert fills[0] + fills[1] > 128
    assert pack_documents(document_texts(no_docs), rules).count() == 0


def test_local_search_saves_a_sequence():
    """Best fit needs three sequences here; exchanges fill two."""
    lengths = [6, 5, 5, 4, 4, 3, 3]
    packed = improve(best_fit(lengths, 15), lengths, 15)
    assert len(packed) == 2
    assert sorted(k for b in packed for k in b) == list(range(7))


def test_local_search_goes_on_after_a_failure():
    """The emptiest sequence can't be emptied here, but another one can."""
    lengths = np.random.default_rng(5).integers(20, 50, 40).tolist()
    assert len(improve(best_fit(lengths, 100), lengths, 100)) == 14


def test_local_search_keeps_every_piece():
    rng = np.random.default_rng(5)
    for _ in range(40):
        lengths = rng.integers(1, 60, 70).tolist()
        first = best_fit(lengths, 100)
        packed = improve([list(b) for b in first], lengths, 100)
        assert len(packed) <= len(first)
        assert sorted(k for b in packed for k in b) == list(range(70))
        assert all(sum(lengths[k] for k in b) <= 100 for b in packed)


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """The fewest sequences that hold all pieces, by trying every way."""
    states = {(0,)}
    for length in sorted(lengths, reverse=True):
        grown = set()
        for fills in states:
            for n, fill in enumerate(fills):
                if fill + length <= capacity:
                    grown.add(tuple(sorted((*fills[:n], fill + length, *fills[n + 1:]))))
            grown.add(tuple(sorted((*fills, length))))
        states = grown
    return min(sum(f > 0 for f in fills) for fills in states)


def test_local_search_is_near_the_fewest_sequences():
    rng = np.random.default_rng(8)
    more = []
    for _ in range(40):
        lengths = rng.integers(10, 60, 9).tolist()
        more.append(len(improve(best_fit(lengths, 100), lengths, 100)) - fewest_sequences(lengths, 100))
    assert min(more) == 0 and max(more) <= 1 and sum(more) <= 2


def test_local_search_over_many_middle_sized_pieces():
    """Best fit leaves about a tenth of each sequence empty here."""
    lengths = np.random.default_rng(5).integers(640, 720, 6000).tolist()
    first = best_fit(lengths, 2048)
    packed = improve([list(b) for b in first], lengths, 2048)
    assert len(first) > 1.08 * len(packed) and len(packed) < 1.02 * sum(lengths) / 2048


def test_repeated_rows_without_an_id_share_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    pieces = spark.range(600).selectExpr("CAST(NULL AS bigint) AS doc_id", "0 AS piece", "0L AS start", "60L AS length", "7L AS ids_crc32")
    rows = packing.pack_pieces(pieces, 128).collect()
    assert len(rows) == 600
    assert sorted(Counter(r["sequence_id"] for r in rows).values()) == [2] * 300
