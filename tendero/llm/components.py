"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``links`` has a larger node ``a`` and a smaller node ``b``. The large star
    moves a node's larger neighbours, the small star its smaller ones; a node's
    neighbours are never gathered in one place."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("n", "m").alias("m"))
    moved = both.join(least, both.a == least.n)
    moved = (moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if large
             else moved.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every linked ``node`` that is
    not itself the smallest of its component.

    ``links`` has two columns, ``a`` and ``b``, of comparable ids; loops and
    repeated links do no harm. Large and small stars alternate until no link
    changes; each round is written to the shared checkpoint folder."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if not state["n"] or tuple(state) == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = tuple(state)
        links = materialize(_star(_star(links, True), False), "links")
