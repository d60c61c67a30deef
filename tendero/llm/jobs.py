"""Jobs over the tables of a data folder: each applies one text operator to a
whole table and returns one compact row per document, page or piece.

Long results such as token ids and texts are given as digests; the operators
return them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.bpe import token_digests, tokenizer_rules
from tendero.llm.common import document_texts, fold
from tendero.llm.exact_dedup import exact_duplicates
from tendero.llm.html_text import extract_text
from tendero.llm.language import LanguageModel, fit_languages, identify_language
from tendero.llm.licenses import license_notices
from tendero.llm.packing import pack_documents
from tendero.llm.phrases import collocations
from tendero.llm.quality import POLICIES, fails, rule_ledger
from tendero.llm.simhash import near_duplicates
from tendero.llm.top_k import nearest
from tendero.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from tendero.llm.urls import judge_urls
from tendero.session import ship_package
from tendero.sources.tables import read_table

SEQUENCE_TOKENS = 2048
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return document_texts(read_table(spark, folder, "documents"))


def language_model(docs: DataFrame) -> LanguageModel:
    """Learn languages from the documents outside the held-out fold."""
    learned = fold(F.col("doc_id"), LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT
    return fit_languages(docs.select("doc_id", "text", "lang").where(learned))


def lowest_language_score(docs: DataFrame, model: LanguageModel) -> float:
    """Lowest score of the labelled documents in the held-out fold whose
    language was told right; 0 without any."""
    held_out = docs.where((fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT) & F.col("lang").isNotNull())
    found = held_out.select("lang", identify_language(F.col("text"), model).alias("found"))
    return found.where("found.lang = lang").agg(F.min("found.score")).first()[0] or 0.0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the fold it was not learned from."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(F.col("text"), language_model(docs))
    return (docs.select("doc_id", found.alias("found"))
            .select("doc_id", (fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and the verdict of the newest policy."""
    ledger = rule_ledger(_documents(spark, folder))
    newest = POLICIES[max(POLICIES)]
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails(POLICIES[1]).alias("base_failed"), (~fails(newest)).alias("kept"), "failures")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    rules = tokenizer_rules(spark)
    return _documents(spark, folder).select("doc_id", token_digests(F.col("text"), rules).alias("d")).select("doc_id", "d.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences as possible."""
    return pack_documents(_documents(spark, folder), tokenizer_rules(spark), SEQUENCE_TOKENS)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of every document, with a digest of each text."""
    return exact_duplicates(_documents(spark, folder), with_digest=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash."""
    found = near_duplicates(_documents(spark, folder), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(_documents(spark, folder))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn toxicity from the labelled documents outside the held-out fold."""
    labelled = (docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
                .where(fold(F.col("doc_id"), TOXICITY_FOLDS) != TOXICITY_HELD_OUT))
    return fit_toxicity(docs, labelled)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the fold it was not learned from."""
    docs = read_table(spark, folder, "documents")
    score = toxicity(F.col("text"), toxicity_model(docs, read_table(spark, folder, "labels")))
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    ship_package(spark)
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"), longest=5, at_least=100, best=2000)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth, in steps of 1/256. Vectors with
    a missing or infinite component take no part."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.when(finite, scaled).alias("vector"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return nearest(queries, vectors, k=5)
