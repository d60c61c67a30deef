"""Quality rules as a ledger of failure bits.

Every text is measured once. The ledger stores the measurements and one bit for
each rule that the text fails. A policy is a set of rules with a version; its
verdicts, and what leaving one of its rules out would change, come from the bits
alone, so texts are not read again when a policy changes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import ship_package

SYMBOLS = "#*$%&|<>"
# A text fails a rule when its condition on the measurements holds. The place
# in this table is the rule's bit; new rules are only added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
# Rules of each version of the policy.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "repeated_lines", "short_words", "long_words"),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    if len(words) <= width:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    window = ids[:len(ids) - width + 1]
    for k in range(1, width):
        # Numbered anew after each word, so that the product can't overflow.
        window = np.unique(window * len(number) + ids[k:len(ids) - width + 1 + k], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    inside = np.zeros(len(ids), bool)
    for k in range(width):
        inside[k:k + len(repeated)] |= repeated
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    starts = sum(len(w) for w in words) - np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) == 0x80)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), int(starts), sum(raw.count(s.encode()) for s in SYMBOLS),
            len(lines), len(lines) - len(set(lines)), repeated_window_words(words))


def measurements(text: Column) -> Column:
    """A struct of all measurements of a text column."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)

    return of(text)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): its measurements and ``failures``,
    whose bit n is set if the text fails rule n. A null or empty text has no
    words and fails ``few_words``."""
    ship_package(docs.sparkSession)
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits))


def policy_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(rules))) != 0


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, documents that fail
    it alone (a policy without the rule would keep them), and all documents."""
    rules = POLICIES[version]
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(rules)))
    counts = ledger.groupBy(failed.alias("failed")).count()
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("long").alias("bit")) for r in rules]))
    return (counts.withColumn("r", rows).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_alone"),
        F.sum("count").alias("documents")))
