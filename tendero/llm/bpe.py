"""Byte-pair encoding and decoding of whole texts by batched merge rounds.

The rules come from a tokenizer file in the JSON format of the ``tokenizers``
library. Many words are merged at once: their symbols lie in one flat NumPy
array, and each round finds the lowest-ranked pair of every word by binary
search over the sorted pair keys and merges it, until no word has a pair left.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tendero.session import ship_package

# Distinct chunks of text whose ids a worker remembers before it starts anew.
REMEMBERED_CHUNKS = 400_000
NO_PAIR = np.iinfo(np.int64).max
# Control characters that Python's split() takes for white space, but the
# tokenizer's pattern does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself if it is visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class Chunks(dict):
    """Numbers the distinct chunks of text in the order they are first seen."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number


class Codec:
    """Encodes and decodes texts by the rules of one tokenizer file."""

    def __init__(self, rules: str) -> None:
        spec = json.loads(rules)
        model = spec["model"]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if (model["type"], level["type"], spec["decoder"]) != ("BPE", "ByteLevel", None):
            raise ValueError("only byte-level BPE files without a decoder are supported")
        self.words = regex.compile(split["pattern"]["Regex"] + "|\n")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = model["vocab"] | self.special
        self.tokens = [""] * (max(vocab.values()) + 1)
        for token, number in vocab.items():
            self.tokens[number] = token
        end = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        self.size = len(self.tokens)
        pairs = np.array([(vocab[a], vocab[b]) for a, b in model["merges"]], np.int64)
        merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], merged[self.ranks]
        # Pairs of bytes, the second one inside a word or at its end, are looked
        # up so often that their answers are kept in tables.
        first, second = np.repeat(self.inner, 512), np.tile(np.append(self.inner, self.last), 256)
        self.byte_rank, self.byte_into = self.pairs(first, second)
        self.forget()

    def forget(self) -> None:
        self.chunks = Chunks()
        self.ids = np.zeros(0, np.int64)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, and what it merges into; ``NO_PAIR``
        where no rule fits."""
        key = left * self.size + right
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[found] == key, self.ranks[found], NO_PAIR), self.merged[found]

    def merge(self, raw: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words at once, and the word of each id. Given are
        the bytes of all words and the word of each byte, in rising order."""
        if not len(raw):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.append(word[1:] != word[:-1], True)
        ids = np.where(ends, self.last[raw], self.inner[raw])
        pair = raw * np.int64(512) + np.append(raw[1:], 0) + 256 * np.append(ends[1:], False)
        rank, into = np.where(ends, NO_PAIR, self.byte_rank[pair]), self.byte_into[pair]
        done_ids, done_words = [], []
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            over = best == NO_PAIR
            done_ids.append(ids[over])
            done_words.append(word[over])
            run = np.flatnonzero((rank == best) & ~over)
            if not len(run):
                break
            # In a run of one symbol every second pair overlaps the one before.
            count = np.arange(len(run))
            begins = np.append(True, np.diff(run) > 1)
            run = run[(count - np.maximum.accumulate(np.where(begins, count, 0))) % 2 == 0]
            ids[run] = into[run]
            keep = ~over
            keep[run + 1] = False
            place = np.cumsum(keep) - 1
            ids, word, rank, into = ids[keep], word[keep], rank[keep], into[keep]
            # Only pairs beside a merged symbol are new.
            merged = place[run]
            rank[merged] = NO_PAIR
            after = merged[merged < len(ids) - 1]
            after = after[word[after] == word[after + 1]]
            rank[after], into[after] = self.pairs(ids[after], ids[after + 1])
            before = merged[merged > 0] - 1
            before = before[word[before] == word[before + 1]]
            rank[before], into[before] = self.pairs(ids[before], ids[before + 1])
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that were not seen before and remember their ids."""
        plain = [" " if chunk in self.special else chunk for chunk in chunks]
        # Letter by letter, so that a final sigma is lowered like any other.
        text = unicodedata.normalize("NFC", "\n".join(plain)).replace("Σ", "σ").lower()
        # Words end with a space and chunks with a line break; neither is in a word.
        marked = " ".join(self.words.findall(text)).encode("utf-8", "replace")
        raw = np.frombuffer(marked, np.uint8)
        space, line = raw == 32, raw == 10
        word, chunk, letter = np.cumsum(space), np.cumsum(line), ~(space | line)
        ids, of = self.merge(raw[letter], word[letter])
        owners = np.zeros(int(word[-1]) + 1 if len(word) else 1, np.int64)
        owners[word[letter]] = chunk[letter]
        owners = owners[of]
        if fixed := [(n, self.special[c]) for n, c in enumerate(chunks) if c in self.special]:
            at, values = np.array(fixed, np.int64).T
            owners, ids = np.append(owners, at), np.append(ids, values)
            order = np.argsort(owners, kind="stable")
            owners, ids = owners[order], ids[order]
        lengths = np.bincount(owners, minlength=len(chunks)).astype(np.int64)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, ids)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text; special tokens in it keep their own ids."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, in order."""
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.forget()
        numbered = []
        for text in texts:
            for token in self.special:
                if token in text:
                    text = text.replace(token, f" {token} ")
            parts = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
            numbered.append(np.fromiter(map(self.chunks.__getitem__, parts), np.int64, len(parts)))
        if self.chunks.new:
            self.learn(self.chunks.new)
            self.chunks.new = []
        for chunks in numbered:
            lengths = self.lengths[chunks]
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            yield self.ids[np.repeat(self.starts[chunks] - ends + lengths, lengths) + np.arange(total)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, joined by spaces: what a tokenizer without a
        decoder gives back."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _codec(rules: str) -> Codec:
    return Codec(rules)


@contextmanager
def worker_codec(rules: Broadcast) -> Iterator[Codec]:
    """The codec of a broadcast tokenizer file, built once per worker. What it
    remembers of the texts goes when the task ends, since other work may follow
    in the same worker."""
    codec = _codec(rules.value)
    try:
        yield codec
    finally:
        codec.forget()


def tokenizer_rules(spark: SparkSession, folder: str | None = None,
                    name: str = "word_bpe_49k.json") -> Broadcast:
    """Send one tokenizer file (a few MB) to the workers. The folder defaults
    to the one that TOKENIZER_DIR names."""
    ship_package(spark)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


# Texts that are encoded together; a batch from Spark may hold more.
TEXTS_AT_ONCE = 256


def encoded(codec: Codec, texts: pd.Series) -> Iterator[np.ndarray]:
    """Ids of each text of a batch (null: none), a few hundred texts at a time."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield from codec.encode_all([t or "" for t in texts.iloc[at:at + TEXTS_AT_ONCE]])


def encode_texts(text: Column, rules: Broadcast) -> Column:
    """Token ids of a text column; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with worker_codec(rules) as codec:
            for texts in batches:
                yield pd.Series([x.astype(np.int32) for x in encoded(codec, texts)], dtype=object)

    # So marked, Spark never runs it anew for each use of the ids.
    return ids.asNondeterministic()(text)


def decode_ids(ids: Column, rules: Broadcast) -> Column:
    """Text of a column of token ids; null and empty lists give empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with worker_codec(rules) as codec:
            for lists in batches:
                yield pd.Series(["" if x is None else codec.decode(np.asarray(x, np.int64)) for x in lists], dtype=object)

    return text(ids)


def token_digests(text: Column, rules: Broadcast) -> Column:
    """Number of tokens, SHA-256 of the ids in decimal, and SHA-256 of the text
    decoded from them, without ever holding the ids of more than a few texts."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with worker_codec(rules) as codec:
            for texts in batches:
                rows = [(len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                         sha256(codec.decode(ids).encode()).hexdigest()) for ids in encoded(codec, texts)]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    # So marked, Spark never runs it anew for each of its columns.
    return of.asNondeterministic()(text)
