"""Prepare a corpus for training a language model, in five stages.

Toxic documents go first, then those without a language, exact copies and near
copies; what is left is packed into training sequences. Every stage works on
what the one before it kept, and is written to the shared checkpoint folder, so
a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import jobs
from tendero.llm.bpe import tokenizer_rules
from tendero.llm.common import document_texts
from tendero.llm.exact_dedup import exact_duplicates
from tendero.llm.language import UNDETERMINED, identify_language
from tendero.llm.packing import pack_documents
from tendero.llm.simhash import near_duplicates
from tendero.llm.toxicity import toxicity
from tendero.session import materialize
from tendero.sources.tables import read_table


# Columns that stages add for their own use.
ROW, FOUND = "_row", "_found"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score under one half."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told: no score may be lower than
    those of held-out documents with a known language. If no language can be
    learned, every document with a letter stays."""
    model = jobs.language_model(docs)
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Scores differ in the last digits with the texts that are scored together.
    lowest = 0.999 * jobs.lowest_language_score(docs, model)
    rows = docs.withColumn(FOUND, identify_language(F.col("text"), model))
    return rows.where((F.col(FOUND)["lang"] != UNDETERMINED) & (F.col(FOUND)["score"] >= lowest)).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Give each row a number of its own, as ids may be missing or repeated. The
    rows are written, so that the numbers stay the same."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group with the same text."""
    rows = numbered(docs)
    found = exact_duplicates(document_texts(rows.select(F.struct("doc_id", ROW).alias("doc_id"), "text")))
    return rows.join(found.where("kept").select(f"doc_id.{ROW}"), ROW, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    found = near_duplicates(document_texts(rows.select(key.alias("doc_id"), "text")), shingle=3, distance=3)
    return rows.join(found.where("doc_id = component_id").select(f"doc_id.{ROW}"), ROW, "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(document_texts(docs), tokenizer_rules(spark), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_undetermined),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
