"""Language identification by a string kernel.

The kernel of two texts counts the character n-grams that both contain, for all
lengths of a blended spectrum at once, divided by the root of their own counts.
A text is placed among a few landmark texts (the Nystrom method), and one ridge
regression per language separates it from the others. The kernel is an inner
product, so landmarks and regressions fold into one matrix, and a batch of texts
is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import LETTERS, bounded_sample
from tendero.session import ship_package

# Longest n-gram, and places that n-grams are hashed to.
SPECTRUM = 4
PLACES = 1 << 14
# Characters scored together. The places would fill up with the n-grams of a much
# longer text, and all texts of that length look alike.
STRETCH = 20_000
# Stretches of text scored by one matrix product.
TEXTS_AT_ONCE = 128
UNDETERMINED = "und"


def grams(text: str | None) -> np.ndarray:
    """Hashed n-grams that a text contains, each once. Case is ignored, and
    everything but letters parts words."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(LETTERS[np.minimum(codes, len(LETTERS) - 1)] | (codes >= len(LETTERS)), codes, 32)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    present = np.zeros(PLACES, bool)
    if len(codes) > 1:
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(SPECTRUM):
            if n >= len(codes):
                break
            mixed = (mixed[:len(codes) - n] if n == 0 else mixed[:-1]) * np.uint32(2654435761) + codes[n:] + np.uint32(n + 1)
            present[(mixed * np.uint32(2246822519)) >> np.uint32(18)] = True
    return np.flatnonzero(present)


def stretches(text: str) -> Iterator[str]:
    """Even parts of a text of at most ``STRETCH`` characters."""
    n = max(1, -(-len(text) // STRETCH))
    return (text[k * len(text) // n:(k + 1) * len(text) // n] for k in range(n))


def presence(texts: list[str | None]) -> np.ndarray:
    """Rows of n-gram presence, scaled so that a row's product with itself is one."""
    rows = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(rows, texts, strict=True):
        found = grams(text)
        row[found] = 1 / np.sqrt(max(len(found), 1))
    return rows


def unpacked(packed: np.ndarray) -> np.ndarray:
    """Presence rows from packed bits, scaled like those of :func:`presence`."""
    rows = np.unpackbits(packed, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


class LanguageModel:
    """Languages, and the matrix that scores presence rows for each.

    Learns from rows of n-gram presence, packed to bits; they are unpacked a few
    hundred at a time."""

    def __init__(self, packed: np.ndarray, langs: list[str], landmarks: int, ridge: float = 1e-2) -> None:
        self.langs = sorted(set(langs))
        self.matrix = np.zeros((PLACES, len(self.langs)), np.float32)
        if not langs:
            return
        target = np.array([[lang == k for k in self.langs] for lang in langs], np.float64)
        chosen = unpacked(packed[np.linspace(0, len(packed) - 1, min(landmarks, len(packed))).astype(int)])
        values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
        good = values > 1e-6
        project = vectors[:, good] / np.sqrt(values[good])
        mapped = np.vstack([(unpacked(packed[at:at + TEXTS_AT_ONCE]) @ chosen.T) @ project
                            for at in range(0, len(packed), TEXTS_AT_ONCE)])
        weights = np.linalg.solve(mapped.T @ mapped + ridge * len(packed) * np.eye(mapped.shape[1]) / 100, mapped.T @ target)
        self.matrix = (chosen.T @ (project @ weights)).astype(np.float32)

    def identify(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and score of each text; texts without a letter are undetermined.
        A long text is scored in even stretches, and gets the mean of those with
        letters."""
        parts = [(n, part) for n, text in enumerate(texts) for part in stretches(text or "")]
        scores, counted = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts))
        for at in range(0, len(parts), TEXTS_AT_ONCE):
            owners = [n for n, _ in parts[at:at + TEXTS_AT_ONCE]]
            rows = presence([part for _, part in parts[at:at + TEXTS_AT_ONCE]])
            np.add.at(scores, owners, rows @ self.matrix)
            np.add.at(counted, owners, rows.any(axis=1))
        for text, row in zip(texts, scores / np.maximum(counted, 1)[:, None], strict=True):
            if not self.langs or not any(map(str.isalpha, text or "")):
                yield UNDETERMINED, 0.0
            else:
                best = int(row.argmax())
                yield self.langs[best], float(min(max(row[best], 0.0), 1.0))


def fit_languages(labelled: DataFrame, per_language: int = 1000, landmarks: int = 300) -> LanguageModel:
    """Learn from rows of doc_id, text and lang.

    At most ``per_language`` texts of each language are used, chosen by a hash
    of doc_id; only the n-grams they contain come to the driver, 2 KB a text.
    Rows without text or language are left out. No rows give a model that
    determines nothing."""
    ship_package(labelled.sparkSession)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.packbits(np.isin(np.arange(PLACES), grams(t))).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "found": found})

    rows = bounded_sample(labelled.where("text is not null and lang is not null"), "doc_id", "lang", per_language)
    sample = rows.select("doc_id", "lang", "text").mapInPandas(packed, "doc_id long, lang string, found binary").toPandas()
    # In order of a hash, so that the landmarks are as mixed as the sample.
    sample = sample.sort_values(["found", "doc_id"], ignore_index=True).sample(frac=1, random_state=0)
    packed_rows = np.frombuffer(b"".join(sample["found"]), np.uint8).reshape(-1, PLACES // 8)
    return LanguageModel(packed_rows, sample["lang"].tolist(), landmarks)


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column. A text that
    is null or has no letter gets the language ``und`` and the score 0."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [x for at in range(0, len(texts), TEXTS_AT_ONCE) for x in model.identify(list(texts.iloc[at:at + TEXTS_AT_ONCE]))]
        return pd.DataFrame(found, columns=["lang", "score"])

    return of(text)
