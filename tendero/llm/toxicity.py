"""Toxicity of texts whose words may be disguised.

Disguise is treated as a noisy channel. The characters of a suspicious word form
a lattice: a digit or sign may stand for a letter, a dot, dash or space may have
been put between letters, and a letter may have been repeated. The Viterbi path
under a character language model of the corpus restores the word. The restored
text is then scored by a logistic regression over parts of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import LETTERS, UNSPACED, bounded_sample
from tendero.session import ship_package

# Letters that signs and digits are written for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
GAPS = frozenset(" .-_*'~/")
EDGES = ".,;:!?\"'()[]{}<>«»„“”#%&*|$"
# Log probability of keeping a sign that could stand for a letter.
KEEP = -12.0
# Characters of a long word after which the part all paths agree on is set aside.
STRETCH = 64
# Places that pairs and triples of characters are hashed to.
PLACES = 1 << 17

PLAIN = re.compile(r"[^\W\d_]+")
REPEATED = re.compile(r"(.)\1\1")
SPELLED = re.compile(r"(?<!\S)(?:[^\W_] ){2,}[^\W_](?!\S)")
HAS_LETTER = re.compile(r"[^\W\d_]")

# Beginnings of words that can be features, by length; shorter words count whole.
STEMS = range(4, 9)
# Lengths of features from anywhere in a word, and in runs of scripts that put no
# spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese).
INNER, INNER_UNSPACED = (4,), (1, 2, 3, 4)
WORDS_REMEMBERED = 200_000
# Distinct word parts that a task counts before it passes them on.
PARTS_COUNTED = 100_000
LONGEST_REMEMBERED = 200
# Texts whose characters are counted together.
TEXTS_AT_ONCE = 128


def _triples(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pair before each character, and of the triple it ends."""
    c = codes.astype(np.uint64)
    pair = c[:-2] * np.uint64(0x9E3779B1) + c[1:-1] * np.uint64(0x85EBCA77)
    mix = np.uint64(0xC2B2AE3D27D4EB4F)
    return ((pair * mix) >> np.uint64(47)).astype(np.int64), (((pair + c[2:] * np.uint64(0x27D4EB2F165667C5)) * mix) >> np.uint64(47)).astype(np.int64)


class CharacterModel:
    """Log probability of a character after two others, from counts."""

    def __init__(self, triples: np.ndarray, pairs: np.ndarray) -> None:
        self.triples, self.pairs = triples, pairs
        self.known: dict[str, float] = {}

    def __call__(self, a: str, b: str, c: str) -> float:
        found = self.known.get(a + b + c)
        if found is None:
            if len(self.known) > WORDS_REMEMBERED:
                self.known.clear()
            pair, triple = _triples(np.array([ord(a), ord(b), ord(c)], np.uint32))
            found = self.known[a + b + c] = float(np.log((self.triples[triple[0]] + 0.01) / (self.pairs[pair[0]] + 1.0)))
        return found


def count_characters(docs: DataFrame) -> CharacterModel:
    """Counts of character triples over all texts, in tables of a fixed size.
    Everything but letters counts as a space."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, PLACES), np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = "  ".join(t or "" for t in batch["text"].iloc[at:at + TEXTS_AT_ONCE]).lower()
                codes = np.frombuffer(f"  {texts} ".encode("utf-32-le", "surrogatepass"), np.uint32)
                codes = np.where(LETTERS[np.minimum(codes, len(LETTERS) - 1)], codes, np.uint32(32))
                for n, places in enumerate(_triples(codes)):
                    counts[n] += np.bincount(places, minlength=PLACES)
        for n in range(2):
            places = np.flatnonzero(counts[n])
            yield pd.DataFrame({"kind": n, "place": places, "n": counts[n][places]})

    rows = (docs.select("text").mapInPandas(counted, "kind int, place int, n long")
            .groupBy("kind", "place").agg(F.sum("n").alias("n")).toPandas())
    tables = np.zeros((2, PLACES))
    tables[rows["kind"], rows["place"]] = rows["n"]
    return CharacterModel(tables[1], tables[0])


def lattice(word: str) -> list[list[tuple[str, float]]]:
    """What each character of a disguised word may have been, with the log
    probability of the disguise."""
    out: list[list[tuple[str, float]]] = []
    for match in re.finditer(r"(.)\1*", word, re.DOTALL):
        c, run = match[1], len(match[0])
        if c.isalpha():
            # Repetition: three or more may stand for one or two letters.
            out += [[(c, 0.0)]] * min(run, 2) if run < 3 else [[(c, 0.0)], [("", 0.0), (c, 0.0)]]
        elif c in LOOKALIKES:
            out += [[(x, -0.5) for x in LOOKALIKES[c]] + [(c, KEEP)]] * min(run, 2)
        elif c in GAPS:
            out.append([("", -0.5), (" ", -4.0)])
        else:
            out.append([(c, KEEP)])
    return out


def restore(word: str, model: CharacterModel) -> str:
    """Most likely original of a disguised word; it may be several words."""
    paths, agreed = {("", " ", " "): (0.0, "")}, []
    for n, options in enumerate(lattice(word), 1):
        ahead: dict[tuple[str, str, str], tuple[float, str]] = {}
        for (_, a, b), (score, text) in paths.items():
            for c, cost in options:
                state = ("", a, b) if not c else ("", b, c)
                total = score + cost + (model(a, b, c) if c else 0.0)
                if state not in ahead or ahead[state][0] < total:
                    ahead[state] = (total, text + c)
        paths = ahead
        if n % STRETCH == 0:
            agreed.append(commonprefix([text for _, text in paths.values()]))
            paths = {state: (score, text[len(agreed[-1]):]) for state, (score, text) in paths.items()}
    return "".join(agreed) + max((score + model(a, b, " "), text) for (_, a, b), (score, text) in paths.items())[1]


class Restored(dict):
    """Restored words of each distinct word, remembered up to a bound."""

    def __init__(self, model: CharacterModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > WORDS_REMEMBERED:
            self.clear()
        bare = word.strip(EDGES)
        if PLAIN.fullmatch(bare) and not REPEATED.search(bare):
            found = (bare,)
        elif not HAS_LETTER.search(word):
            found = ()
        else:
            # A sign at the edge may be a letter or only mark the word's end.
            found = tuple(dict.fromkeys(w for form in {bare, word.rstrip(".,;:?\"'")} if form
                                        for w in restore(form, self.model).split()))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = found
        return found


def words_of(text: str | None) -> set[str]:
    """Distinct words of a text as written, in lower case; letters spelled out
    with spaces between them are one word."""
    text = (text or "").lower()
    words = set(text.split())
    if sum(len(w) == 1 for w in words) > 1:
        words.update(m[0] for m in SPELLED.finditer(text))
    return words


def stems(word: str) -> list[str]:
    """Parts of a word that can be features, each once. A space ends those that
    are whole short words."""
    found = [word[:n] for n in STEMS if n <= len(word)] or [word + " "]
    for n in INNER if word.isascii() or not UNSPACED.search(word) else INNER_UNSPACED:
        found += [word[k:k + n] for k in range(len(word) - n + 1)]
    return list(dict.fromkeys(found))


def distinct_features(ranked: list[tuple[str, int, int]], most: int) -> list[str]:
    """The first ``most`` of ranked features with their clean and toxic counts.
    One that holds a better one, or is part of it, and has the same counts stands
    for the same words and is left out, so long words don't crowd out others."""
    chosen: dict[tuple[int, int], list[str]] = {}
    found: list[str] = []
    for stem, *counts in ranked:
        same = chosen.setdefault(tuple(counts), [])
        if len(found) < most and not any(stem in s or s in stem for s in same):
            same.append(stem)
            found.append(stem)
    return found


class ToxicityModel:
    """Weights of parts of words that tell toxic texts from others."""

    def __init__(self, characters: CharacterModel, features: list[str], weights: np.ndarray, bias: float) -> None:
        self.restored = Restored(characters)
        self.places = {f: n for n, f in enumerate(features)}
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"restored": Restored(self.restored.model), "known": {}}

    def found(self, text: str | None) -> list[int]:
        """Features of a text: each known part once for the first word that has
        it, and once more for a second."""
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        counts: Counter[int] = Counter()
        for word in words_of(text):
            hits = self.known.get(word)
            if hits is None:
                hits = tuple(self.places[s] for w in self.restored[word] for s in stems(w) if s in self.places)
                if len(word) <= LONGEST_REMEMBERED:
                    self.known[word] = hits
            if hits:
                counts.update(hits)
        return [*counts, *(k + len(self.places) for k, n in counts.items() if n > 1)]

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[self.found(text)].sum(), -30, 30))))


def _regress(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton steps."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(rows.shape[1], ridge), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labelled: DataFrame, per_label: int = 8000, n_features: int = 256) -> ToxicityModel:
    """Learn from rows of doc_id, text and toxic (0 or 1).

    The character model counts all texts of ``docs``. The regression uses at most
    ``per_label`` texts of each label, chosen by a hash of doc_id, and the
    ``n_features`` parts of words that part the labels best. Rows without a
    label are left out; without both labels every score is 0.5 or the share of
    the one label there is."""
    ship_package(docs.sparkSession)
    characters = count_characters(docs)
    sample = bounded_sample(labelled.where("toxic in (0, 1)"), "doc_id", "toxic", per_label).select("text", "toxic")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restored, counts = Restored(characters), (Counter(), Counter())

        def portion() -> pd.DataFrame:
            rows = [(s, (1 - toxic) * n, toxic * n) for toxic in (0, 1) for s, n in counts[toxic].items()]
            for c in counts:
                c.clear()
            return pd.DataFrame(rows, columns=["stem", "clean", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic].update({s for w in words_of(text) for r in restored[w] for s in stems(r)})
                counts[toxic][""] += 1
                if len(counts[0]) + len(counts[1]) > PARTS_COUNTED:
                    yield portion()
        yield portion()

    parts = (sample.mapInPandas(counted, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("stem = '' or toxic > 2").persist())
    totals = parts.where("stem = ''").first()
    clean, toxic = (totals["clean"], totals["toxic"]) if totals else (0, 0)
    if not clean or not toxic:
        parts.unpersist()
        return ToxicityModel(characters, [], np.zeros(0), 0.0 if clean == toxic else float(np.log((toxic + 1) / (clean + 1))))
    share = F.col("toxic") / toxic - F.col("clean") / clean
    spread = F.sqrt((F.col("toxic") + F.col("clean") + 1) / (toxic + clean))
    best = parts.where((F.col("stem") != "") & (share > 0)).orderBy((share / spread).desc(), F.length("stem").desc(), "stem").limit(8 * n_features)
    features = distinct_features([tuple(r) for r in best.select("stem", "clean", "toxic").collect()], n_features)
    parts.unpersist()
    model = ToxicityModel(characters, features, np.zeros(2 * len(features)), 0.0)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"found": [model.found(t) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = sample.mapInPandas(described, "found array<int>, toxic int").groupBy("found", "toxic").count().toPandas()
    # Texts with the same features are one row, repeated in the regression.
    rows = rows.loc[rows.index.repeat(rows["count"])]
    matrix = np.zeros((len(rows), 2 * len(features)), np.float32)
    for row, found in zip(matrix, rows["found"], strict=True):
        row[np.asarray(found, int)] = 1
    model.weights, model.bias = _regress(matrix, rows["toxic"].to_numpy(float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Scores of a text column; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text)
