"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
shingles. Two fingerprints that differ in at most ``distance`` bits agree on at
least ``BLOCKS - distance`` of the blocks they are split into, so joining on
every choice of that many blocks finds each close pair; the Hamming distance
then decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.components import connected_components
from tendero.session import materialize, ship_package

BLOCKS = 6
# Fingerprints of one block value that a single task compares with each other.
FINGERPRINTS_AT_ONCE = 2048
# Largest block value whose pairs are found by a plain join.
JOINED_AT_MOST = 32
# Hashes whose bits are counted at once.
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: A-Z lowered, words parted by ASCII white space,
    every shingle hashed by XXH64 with seed 42, repeats included. A text with
    fewer words has one shingle; one without words has the fingerprint zero."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].astype(">u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def block_masks(distance: int) -> list[int]:
    """Bits kept by each choice of blocks on which close fingerprints agree."""
    edges = [round(k * 64 / BLOCKS) for k in range(BLOCKS + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(left: np.ndarray, right: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable through pairs within the
    distance, where one end is in ``left`` and the other in ``right``: fewer
    links than fingerprints, however many pairs are close."""
    values = np.unique(np.concatenate([left, right]))
    label = np.arange(len(values))
    at, bits = np.searchsorted(values, right), right.view(np.uint64)
    out = []
    for a, own in zip(np.searchsorted(values, left).tolist(), left.view(np.uint64), strict=True):
        close = at[np.bitwise_count(bits ^ own) <= distance]
        for other in np.unique(label[close]).tolist():
            if other != label[a]:
                out.append((int(values[a]), int(values[close[label[close] == other][0]])))
                label[label == other] = label[a]
    return out


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect the same
    groups as all pairs within the distance.

    Fingerprints that share a chosen set of blocks are joined and compared. A
    block value with many fingerprints is dealt into squares of bounded size,
    each compared by one task, so no group is gathered whole."""
    masks = F.posexplode(F.array(*[F.lit(m).cast("long") for m in block_masks(distance)])).alias("choice", "mask")
    keyed = (prints.select("fingerprint").distinct().select("fingerprint", masks)
             .select("choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block"), "fingerprint"))
    counts = keyed.groupBy("choice", "block").count().where("count > 1")
    parts = F.when(F.col("count") > JOINED_AT_MOST, F.ceil(F.col("count") / FINGERPRINTS_AT_ONCE)).otherwise(0)
    sizes = materialize(counts.select("choice", "block", parts.alias("parts")), "blocks")
    shared = keyed.join(sizes, ["choice", "block"])
    few = shared.where("parts = 0")
    pairs = (few.select("choice", "block", F.col("fingerprint").alias("a"))
             .join(few.select("choice", "block", F.col("fingerprint").alias("b")), ["choice", "block"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    if sizes.where("parts > 0").isEmpty():
        return pairs

    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    squares = (shared.where("parts > 0").withColumn("own", part).withColumn("other", other)
               .select("choice", "block", "fingerprint", F.least("own", "other").alias("row"),
                       F.greatest("own", "other").alias("col"), (F.col("own") <= F.col("other")).alias("first")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy()
        first = group["first"].to_numpy()
        same = group["row"].iloc[0] == group["col"].iloc[0]
        links = forest(values[first], values if same else values[~first], distance)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    dense = squares.groupBy("choice", "block", "row", "col").applyInPandas(compare, "a long, b long")
    return pairs.unionByName(dense)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked.

    Returns doc_id, fingerprint (signed) and component_id, the smallest doc_id
    that can be reached over links, the document's own included. Null texts are
    empty; repeated rows are documents of one group."""
    ship_package(docs.sparkSession)
    prints = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "prints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_pairs(prints, distance)
    groups = connected_components(links)
    # The component of a fingerprint is named by a fingerprint; its smallest
    # document is found per component, over one row per fingerprint.
    named = (first.join(groups, first.fingerprint == groups.node, "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
