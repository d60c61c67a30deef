"""The prefix trie of conversations: which beginnings are shared, and by how many.

A node is a distinct sequence of first turns. Every beginning has a digest, and a
count-min sketch of all digests tells which of them may be shared: an estimate of
one proves that only one conversation begins so. What follows such a beginning is
described where it stands; only the others are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.exact_dedup import is_marked, mark_groups
from tendero.operators.ranges import running_sums
from tendero.session import materialize, ship_package

# Cells of each of the two rows of the sketch. One bit a cell tells whether its
# count is over one, which is all that the screening asks (2 MB).
CELLS = 1 << 23
NODE = ["depth", "path"]
# Ids that are written out together before their digest is taken.
IDS_AT_ONCE = 256


def _number(digest: Column) -> Column:
    """The first 96 bits of a hexadecimal digest as a whole number."""
    high, low = (F.conv(F.substring(digest, at, 12), 16, 10).cast("decimal(38,0)") for at in (1, 13))
    return high * F.lit(1 << 48).cast("decimal(16,0)") + low


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and number of first turns, from 0 on:
    conv_id, depth, ``path`` (digest of those turns), ``before`` (digest without
    the last of them), ``size`` (bytes of the last text) and ``n_turns``.

    A path is the sum of one digest for each turn and its place, so the turns of
    a long conversation can be summed by several tasks."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias("said"),
        F.octet_length(text).cast("long").alias("size"), F.lit(1).alias("one"))
    placed = running_sums(said, "one", [F.asc_nulls_first("turn"), F.col("said")], ["conv_id"])
    coded = placed.select("conv_id", F.col("running").alias("depth"), "size", F.col("whole").alias("n_turns"),
                          _number(F.md5(F.concat("running", F.lit(":"), "said"))).alias("code"))
    summed = running_sums(coded, "code", [F.col("depth")], ["conv_id"])
    paths = materialize(summed.select("conv_id", "depth", F.col("running").cast("decimal(38,0)").alias("path"),
                                      (F.col("running") - F.col("code")).cast("decimal(38,0)").alias("before"), "size", "n_turns"), "paths")
    nothing = F.lit(0).cast("decimal(38,0)")

    def starts(rows: DataFrame, n_turns: Column) -> DataFrame:
        return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), nothing.alias("path"),
                           nothing.alias("before"), F.lit(0).cast("long").alias("size"), n_turns.alias("n_turns"))

    first = paths.where("depth = 1")
    found = paths.unionByName(starts(first, F.col("n_turns")))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(first, "conv_id", "left_anti")
        found = found.unionByName(starts(silent, F.lit(0).cast("long")))
    return found


def may_be_shared(rows: DataFrame, cells: int = CELLS) -> tuple[Column, Column]:
    """Whether more than one row may have this path, and that before it, by a
    count-min sketch of two rows: no only where a cell counts one."""

    def places(depth: Column, path: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(path, depth), F.lit(cells)), F.pmod(F.xxhash64(depth, path), F.lit(cells)) + cells]

    counted = rows.select(F.explode(F.array(*places(F.col("depth"), F.col("path")))).alias("key")).groupBy("key").count()
    marks = mark_groups(counted.where("count > 1").select("key"), 2 * cells)

    def shared(depth: Column, path: Column) -> Column:
        one, other = places(depth, path)
        return is_marked(marks, one, 2 * cells) & is_marked(marks, other, 2 * cells)

    return shared(F.col("depth"), F.col("path")), shared(F.col("depth") - 1, F.col("before"))


def id_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the rising, comma-joined conv_ids of each node. Ids are written
    out in short pieces by ranges; one task then reads the pieces of a node in
    order and never holds more than a batch of them."""

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = np.arange(len(batch)) // IDS_AT_ONCE
            yield (batch.groupby([*NODE, number], sort=False)["conv_id"]
                   .agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index()[[*NODE, "first", "ids"]])

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for depth, path, ids in zip(batch["depth"], batch["path"], batch["ids"], strict=True):
                if (depth, path) == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (depth, path), sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    keys = "depth long, path decimal(38,0)"
    pieces = (rows.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInPandas(written, f"{keys}, first long, ids string"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(digested, f"{keys}, ends_sha256 string")


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``parent_n_convs``, those of the node one turn
    shorter.

    Of nodes with at least a thousandth of all nodes as children there are at most
    a thousand. They are sent to all tasks, so their many children stay where they
    are; the others are joined by shuffling."""
    total = nodes.count()
    keys = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("before"), F.col("conv_id").alias("parent_conv_id"),
                        F.col("n_convs").alias("parent_n_convs"), (F.col("n_children") * 1000 >= total).alias("many"))
    found = nodes.join(F.broadcast(keys.where("many")), ["depth", "before"], "left")
    rest = found.where("many IS NULL").select(nodes.columns).join(keys.where("NOT many"), ["depth", "before"], "left")
    return found.where("many").unionByName(rest).drop("many")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, nulls first and ties by what was
    said; null roles and texts are empty, and repeated rows are repeated turns.
    Rows without a conv_id are left out. ``conversations`` may name further
    conv_ids, which have no turns. Without any conversation there are no nodes.

    Each node has conv_id (its smallest member), depth, parent_conv_id (null for
    the root, of depth 0), n_convs (members), n_children, n_leaves (childless nodes
    below it or itself), saved_tokens (bytes of text that need not be read again if
    every shared turn below is read once) and ends_sha256 (digest of the conv_ids
    that end there, rising and joined by commas).

    The size of the sketch changes how much is shuffled, never the result."""
    ship_package(turns.sparkSession)
    rows = materialize(beginnings(turns, conversations), "beginnings")
    _, grouped = may_be_shared(rows, cells)
    marked = materialize(rows.withColumn("grouped", (F.col("depth") == 0) | grouped), "screened")
    own = F.sha2(F.when(F.col("depth") == F.col("n_turns"), F.col("conv_id").cast("string")).otherwise(""), 256)
    alone = marked.where("NOT grouped").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), own.alias("ends_sha256"))

    members = marked.where("grouped")
    nodes = materialize(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_turns").alias("longest"),
        F.max("before").alias("before"), F.max("size").alias("size")), "nodes")
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("path")).agg(F.count("*").alias("found"))
    # What follows a node with one member may be described elsewhere.
    nodes = nodes.join(below, NODE, "left").withColumn("n_children", F.coalesce("found", (F.col("longest") > F.col("depth")).cast("long")))
    nodes = materialize(with_parents(materialize(nodes, "nodes")), "nodes")
    # Each shared node counts once, in its smallest member, and so does the only
    # leaf below the first node that a conversation has for itself. A member then
    # adds up what counts in it from each depth on.
    shared = F.col("n_convs") > 1
    leaf = F.when(shared, F.col("n_children") == 0).otherwise(F.coalesce(F.col("parent_n_convs") > 1, F.lit(False)))
    counted = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), leaf.cast("long").alias("leaf"))
    weighed = members.select("conv_id", *NODE).join(counted, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaf"])
    summed = running_sums(weighed, ["saved", "leaf"], [F.col("depth")], ["conv_id"])
    totals = summed.groupBy(*NODE).agg(*[F.sum(F.col(f"whole_{c}") - F.col(f"running_{c}") + F.col(c)).alias(name)
                                         for c, name in (("leaf", "n_leaves"), ("saved", "saved_tokens"))])
    ends = id_digests(members.where("depth = n_turns"))
    return nodes.join(totals, NODE).join(ends, NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        F.when(shared, F.col("n_leaves")).otherwise(1).alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).unionByName(alone)
