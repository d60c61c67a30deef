"""Phrases whose words stand together far more often than apart.

Phrases are counted in a HAT-trie: a shallow trie of word numbers whose leaves are
hash containers, each of which bursts into a further level once it is large. A
task that holds too many phrases spills its largest subtrees as sorted runs. Runs
are dealt into ranges of the sorted order, so each range holds some prefixes of
the trie, and merged there.

A phrase is never more frequent than a part of it. Words are therefore counted
first, then pairs of frequent words, then longer phrases of frequent pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import materialize, ship_package

# The words of a phrase are joined by tabs while it is counted. The few signs that
# sort before a tab are put as bytes that no text has, so that phrases with the same
# first words stand together when sorted.
JOINT = b"\x09"
LOW, UNUSED = bytes(range(9)), bytes([0xC0, *range(0xF8, 0x100)])
# Lower-cases A-Z, and leaves two kinds of gaps: a space between words, a line
# break between pieces.
GAPS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x09\x0b\x0c\x0d" + LOW, b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n \n\n\n" + UNUSED)
AS_WRITTEN = bytes.maketrans(UNUSED, LOW)
# Bytes of text that are counted at once.
BYTES_AT_ONCE = 1 << 22
# Distinct words, and distinct phrases, that a task holds before it spills.
WORDS_HELD, PHRASES_HELD = 300_000, 400_000
# Distinct phrases in a container before it bursts.
BURST = 8192
# Bits of the map that marks frequent words or pairs (8 MB). Others may share a
# bit with one of them, which costs a count but changes no result.
SCREEN_BITS = 1 << 26


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, cleaned and joined up to a few MB."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            raw = text.encode().translate(GAPS)
            held.setdefault(lang, []).append(raw)
            sizes[lang] += len(raw)
            if sizes[lang] > BYTES_AT_ONCE:
                yield lang, b"\n".join(held.pop(lang))
                del sizes[lang]
        for lang, texts in held.items():
            yield lang, b"\n".join(texts)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of each language occurs: lang, word (bytes), n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def run() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                                  "word": pa.array(found.keys(), pa.binary()),
                                                  "n": pa.array(found.values(), pa.int64())})
            counts.clear()

        for lang, raw in _portions(batches):
            counts.setdefault(lang, Counter()).update(raw.split())
            if sum(map(len, counts.values())) > WORDS_HELD:
                yield from run()
        yield from run()

    return docs.mapInArrow(counted, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _marks(frequent: DataFrame, hashed: Column) -> Broadcast:
    """Send a map of hashes, of a fixed size, to the workers."""
    place = hashed.bitwiseAND(F.lit(SCREEN_BITS - 1))
    words = (frequent.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toPandas())
    marks = np.zeros(SCREEN_BITS // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return frequent.sparkSession.sparkContext.broadcast(marks.view(np.uint64))


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(SCREEN_BITS - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _turned(hashes: np.ndarray) -> np.ndarray:
    return hashes << np.uint64(17) | hashes >> np.uint64(47)


class Words(dict):
    """Numbers the frequent words of a language from 1 on; others are 0."""

    def __init__(self, lang: str, marks: np.ndarray, names: list[tuple[str, bytes]], hashes: list[int]) -> None:
        super().__init__()
        self.lang, self.marks, self.names, self.hashes = lang, marks, names, hashes
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, self.seed)
        place = value & (SCREEN_BITS - 1)
        number = 0
        if int(self.marks[place >> 6]) >> (place & 63) & 1:
            self.names.append((self.lang, word))
            self.hashes.append(value)
            number = len(self.names) - 1
        self[word] = number
        return number


class PhraseTrie:
    """Counts phrases of word numbers, given as rows that end in zeros."""

    def __init__(self) -> None:
        self.root: dict[int, dict] = {}
        self.held = 0

    def add(self, rows: np.ndarray, node: dict | None = None) -> None:
        """Count each row once."""
        if not len(rows):
            return
        node = self.root if node is None else node
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])).tolist()
        keys = np.ascontiguousarray(rows[:, 1:]).view(f"V{4 * (rows.shape[1] - 1)}").ravel().tolist()
        for word, start, end in zip(rows[starts, 0].tolist(), starts, [*starts[1:], len(rows)], strict=True):
            child = node.setdefault(word, Counter())
            if type(child) is dict:
                self.add(rows[start:end, 1:], child)
                continue
            before = len(child)
            child.update(keys[start:end])
            self.held += len(child) - before
            if len(child) > BURST and rows.shape[1] > 2:
                node[word] = burst = {}
                for key, n in child.items():
                    burst.setdefault(int.from_bytes(key[:4], "little"), Counter())[key[4:]] = n

    def entries(self, node: dict, path: bytes) -> Iterator[tuple[bytes, int]]:
        """All rows below a node with their counts."""
        for key, child in node.items():
            if type(node) is Counter:
                yield path + key, child
            else:
                yield from self.entries(child, path + key.to_bytes(4, "little"))

    def size(self, node: dict) -> int:
        return len(node) if type(node) is Counter else sum(map(self.size, node.values()))

    def spill(self, left: int) -> Iterator[tuple[bytes, int]]:
        """Take out whole subtrees, the largest first, until at most ``left``
        phrases are held."""
        for size, word in sorted(((self.size(child), word) for word, child in self.root.items()), reverse=True):
            if self.held <= left:
                return
            self.held -= size
            yield from self.entries({word: self.root.pop(word)}, b"")


def _run(entries: Iterator[tuple[bytes, int]], names: list[tuple[str, bytes]], longest: int) -> Iterator[pa.RecordBatch]:
    """A spilled subtree as a run sorted by language and words."""
    keys, counts = [], []
    for key, n in entries:
        keys.append(key)
        counts.append(n)
    if keys:
        rows = np.frombuffer(b"".join(keys), np.int32).reshape(-1, longest)
        # Numbers of the words in sorted order; 0 stays first and stands for none.
        used = np.unique(rows[rows > 0])
        ordered = sorted(used.tolist(), key=names.__getitem__)
        rank = np.zeros(len(names), np.int32)
        rank[ordered] = np.arange(1, len(ordered) + 1)
        rows = rank[rows]
        order = np.lexsort(rows.T[::-1])
        rows = rows[order]
        text = pa.array([names[n][1] for n in ordered], pa.binary())
        lang = pa.array([names[n][0] for n in ordered], pa.string())
        yield pa.RecordBatch.from_pydict({"lang": lang.take(pa.array(rows[:, 0] - 1)), "phrase": pc.binary_join(_lists(rows - 1, text), JOINT),
                                          "n": pa.array(np.array(counts, np.int64)[order])})


def _lists(rows: np.ndarray, text: pa.Array) -> pa.Array:
    """Rows of places in ``text``, which end in negative numbers, as lists."""
    given = rows >= 0
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(given.sum(axis=1))), pa.int32()), text.take(pa.array(rows[given])))


def count_phrases(docs: DataFrame, words: Broadcast, pairs: Broadcast | None, shortest: int, longest: int, at_least: int) -> DataFrame:
    """Phrases of ``shortest`` to ``longest`` words that occur at least so often:
    lang, words (bytes), n. Only those are counted whose words are marked in
    ``words``, and whose pairs of neighbours are in ``pairs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Number 0 is for words that are not frequent.
        names, hashes, known, trie = [("", b"")], [0], {}, PhraseTrie()
        for lang, raw in _portions(batches):
            if lang not in known:
                known[lang] = Words(lang, words.value, names, hashes)
            split = raw.split()
            ids = np.fromiter(map(known[lang].__getitem__, split), np.int32, len(split))
            signs = np.frombuffer(raw, np.uint8)
            gap = np.append(True, (signs == 32) | (signs == 10))
            piece = np.searchsorted(np.flatnonzero(signs == 10), np.flatnonzero(gap[:-1] & ~gap[1:]))
            # Whether each word goes on with the next.
            joined = np.append((piece[1:] == piece[:-1]) & (ids[1:] > 0) & (ids[:-1] > 0), False)[:len(ids)]
            if pairs is not None and len(ids):
                at = np.flatnonzero(joined)
                value = np.array(hashes, np.uint64)
                joined[at] = _marked(pairs.value, _turned(value[ids[at]]) ^ value[ids[at + 1]])
            at = np.flatnonzero(joined)
            rows = np.zeros((len(at), longest), np.int32)
            for k in range(longest):
                going = at + k < len(ids)
                if k:
                    going &= joined[np.minimum(at + k - 1, len(ids) - 1)] & (rows[:, k - 1] > 0)
                rows[going, k] = ids[at[going] + k]
            trie.add(rows[rows[:, shortest - 1] > 0])
            if trie.held > PHRASES_HELD:
                yield from _run(trie.spill(PHRASES_HELD // 2), names, longest)
            if sum(map(len, known.values())) > WORDS_HELD:
                yield from _run(trie.spill(0), names, longest)
                names, hashes, known = names[:1], hashes[:1], {}
        yield from _run(trie.spill(0), names, longest)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up each phrase over the rows that begin with it. One that reaches
        the edge of a batch may go on elsewhere, so it is kept whatever its count."""
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, lists, n = batch["lang"].dictionary_encode(), pc.split_pattern(batch["phrase"], JOINT), batch["n"].to_numpy()
            text = lists.flatten().dictionary_encode()
            given = np.arange(longest) < np.diff(lists.offsets.to_numpy())[:, None]
            rows = np.full(given.shape, -1, np.int64)
            rows[given] = text.indices.to_numpy()
            speech = lang.indices.to_numpy()
            new = np.append(True, speech[1:] != speech[:-1])
            for k in range(1, longest + 1):
                new[1:] |= rows[1:, k - 1] != rows[:-1, k - 1]
                if k < shortest:
                    continue
                starts = np.flatnonzero(new)
                total = np.add.reduceat(n, starts)
                edge = (starts == 0) | (np.append(starts[1:], len(rows)) == len(rows))
                kept = (rows[starts, k - 1] >= 0) & (edge | (total >= at_least))
                yield pa.RecordBatch.from_pydict({
                    "lang": lang.dictionary.take(pa.array(speech[starts[kept]])),
                    "words": _lists(rows[starts[kept], :k], text.dictionary), "n": pa.array(total[kept])})

    runs = materialize(docs.mapInArrow(counted, "lang string, phrase binary, n long"), "runs")
    return (runs.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
            .mapInArrow(merged, "lang string, words array<binary>, n long")
            .groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least))


def collocations(docs: DataFrame, longest: int = 5, at_least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (lang, text).

    A-Z are lower-cased. Texts fall into pieces at ``. , ; : ! ?`` and line breaks,
    and pieces into words at spaces and tabs. A null text is empty and a null
    language ``und``. Phrases have 2 to ``longest`` words of one piece and occur at
    least ``at_least`` times. One that is part of a longer phrase with the same count
    is left out.

    The score compares a phrase with the chance that its two parts meet: 1000 * a *
    n / (l * r), rounded down, with the counts of the phrase, of all words of the
    language and of both parts, at the cut where it is lowest (ties: the first).
    Returns lang, rank, phrase, a, l, r, n and score; ties in rank go to the more
    frequent phrase, then to the first in byte order. No words give no rows."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = materialize(count_words(docs), "words")
    totals = materialize(words.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    frequent = words.where(F.col("n") >= at_least)
    by_word = _marks(frequent, F.xxhash64("lang", "word"))
    pairs = materialize(count_phrases(docs, by_word, None, 2, 2, at_least), "pairs")
    first, second = (F.xxhash64("lang", F.col("words")[n]) for n in (0, 1))
    turned = F.shiftleft(first, 17).bitwiseOR(F.shiftrightunsigned(first, 47))
    longer = count_phrases(docs, by_word, _marks(pairs, turned.bitwiseXOR(second)), 3, longest, at_least) if longest > 2 else pairs.where("false")
    phrases = materialize(pairs.unionByName(longer).withColumnRenamed("n", "a"), "phrases")

    inside = phrases.where("size(words) > 2").select("lang", F.explode(F.array(
        F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "a")
    kept = phrases.join(inside, ["lang", "words", "a"], "left_anti")
    parts = frequent.select("lang", F.array("word").alias("words"), "n").unionByName(phrases.withColumnRenamed("a", "n"))
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    for name, part in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words))")):
        counts = parts.select("lang", F.col("words").alias("part"), F.col("n").alias(name))
        cuts = cuts.withColumn("part", F.expr(part)).join(counts, ["lang", "part"]).drop("part")
    score = F.expr("(CAST(1000 AS DECIMAL(38,0)) * a * n) div (CAST(l AS DECIMAL(38,0)) * r)")
    scored = (cuts.join(totals, "lang").groupBy("lang", "words", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")

    @F.pandas_udf("string")
    def written(words: pd.Series) -> pd.Series:
        return words.map(lambda ws: b" ".join(ws).translate(AS_WRITTEN).decode())

    return (scored.select("lang", written("words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
