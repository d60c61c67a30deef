"""Small helpers shared by the text operators."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Which code points of the basic plane are letters.
LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer,
# Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Sampling divides the range of hashes into two to this power slices.
SLICE_BITS = 12


def fold(key: Column, folds: int) -> Column:
    """Number from 0 to ``folds - 1`` of the fold a key belongs to, the same
    on every run: CRC-32 of the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """The ``per_label`` rows of each label with the smallest hashes of the key,
    or all of a label with fewer; rows without a label are left out.

    Rows are first counted by label and slice of the hash range. Only keys of
    the slices that hold the smallest hashes are ranked, so no task sees all
    rows of a frequent label. The chosen keys, at most ``per_label`` times the
    number of labels, are then sent to the scan."""
    keys = rows.select(key, label, F.xxhash64(key).alias("_hash")).withColumn("_slice", F.shiftright("_hash", 64 - SLICE_BITS))
    earlier = Window.partitionBy(label).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (keys.groupBy(label, "_slice").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
              .where(F.col("_before") < per_label).select(label, "_slice"))
    order = Window.partitionBy(label).orderBy("_hash", key)
    chosen = (keys.join(F.broadcast(slices), [label, "_slice"], "left_semi").withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= per_label).select(key).distinct())
    return rows.join(F.broadcast(chosen), key, "left_semi")


def document_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text (null: empty) of each row, so that other
    columns never clash with an operator's own."""
    return docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
