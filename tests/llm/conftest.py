"""Small tables with odd rows, made up for the tests of the text operators."""

from __future__ import annotations

import pytest

SENTENCES = [
    "The quick brown fox jumps over the lazy dog while the small cat sleeps near the warm stove.",
    "Der schnelle braune Fuchs springt über den faulen Hund und die kleine Katze schläft neben dem Ofen.",
    "El rápido zorro marrón salta sobre el perro perezoso mientras la gata pequeña duerme junto a la estufa.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and clashing extra columns."""
    texts = [None, "", " \n\t", "a", "A  b\nc", SENTENCES[0], SENTENCES[0], SENTENCES[0] + " ", "Σ ΑΣ İ é é",
             "x" * 30_000, "word " * 5000, "#$%& *** <b> | 123", "<|endoftext|> end", "one\ntwo\none\none"]
    texts += [f"{SENTENCES[n % 3]} {n} {SENTENCES[n % 3][::-1]}" for n in range(40)]
    rows = [(n, t, None if n % 7 == 0 else ("en", "de", "es")[n % 3], n, True, "x") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, score int, kept boolean, digest string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
