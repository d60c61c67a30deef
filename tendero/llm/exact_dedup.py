"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by length and a hash of their beginning, then
by a hash of the whole text. Each step looks only at texts whose group still has
another member, so most texts are never read past their beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import materialize

# Characters hashed in the second step.
PREFIX = 128
# Bits of the map that marks the groups with more than one member (1 MB).
MAP_BITS = 1 << 23


def mark_groups(keys: DataFrame, bits: int = MAP_BITS) -> Column:
    """A bit map of the hashes in column ``key``, as one array of 64-bit words.

    It has a fixed size and is sent to the tasks as a constant. Other keys may
    share a bit, never the other way round."""
    place = F.pmod(F.col("key"), F.lit(bits))
    words = (keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(key, {bits}) % 64 as int))").alias("bit"))
             .unionByName(keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit")))
             .groupBy("word").agg(F.bit_or("bit").alias("bit")))
    return words.agg(F.sort_array(F.collect_list(F.struct("word", "bit"))).getField("bit")).scalar()


def is_marked(marks: Column, key: Column, bits: int = MAP_BITS) -> Column:
    """Whether a hash's bit is set in a map made by :func:`mark_groups`."""
    place = F.pmod(key, F.lit(bits))
    word = F.get(marks, F.shiftright(place, 6).cast("int"))
    return F.getbit(word, (place % 64).cast("int")) == 1


def exact_duplicates(docs: DataFrame, with_digest: bool = False) -> DataFrame:
    """Find documents (doc_id, text) with identical texts.

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept and
    digest, the SHA-256 of the texts that were compared whole; ``with_digest``
    adds it for all others, which takes another look at every text.
    Null texts count as empty and are equal to each other. Rows that repeat a
    doc_id and its text are one document and share its decision."""
    text = F.coalesce("text", F.lit(""))
    length, start = F.octet_length(text), F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX))
    looked = materialize(docs.select("doc_id", length.alias("length"), start.alias("start")), "lengths")
    same_length = looked.groupBy("length").count().where("count > 1").select(F.xxhash64("length").alias("key"))
    by_length = mark_groups(same_length)
    same_start = (looked.where(is_marked(by_length, F.xxhash64("length")))
                  .groupBy("start").count().where("count > 1").select(F.col("start").alias("key")))
    by_start = mark_groups(same_start)
    compared = is_marked(by_start, start)
    digest = F.sha2(text, 256)
    hashed = materialize(docs.select("doc_id", compared.alias("compared"),
                                     (digest if with_digest else F.when(compared, digest)).alias("digest")), "digests")
    # Written first, so that Spark may split a large group in the join below.
    groups = materialize(hashed.where("compared").groupBy("digest")
                         .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "groups")
    # Texts that were not compared are alone in their group and need no join.
    alone = hashed.where("NOT compared").select("*", F.lit(None).cast(groups.schema["keep_id"].dataType).alias("keep_id"),
                                                F.lit(None).cast("long").alias("group_size"))
    return hashed.where("compared").join(groups, "digest", "left").unionByName(alone).select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"), "digest")
