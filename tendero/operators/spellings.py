"""Known names that an unlisted spelling may stand for.

Two texts within ``d`` edits share at least one of ``d + 1`` even parts of either
of them, moved by at most ``d`` places. Known names are stored by their parts and
spellings look up their substrings, so only pairs with a common part are compared.
The number of lookups grows with the length of a spelling only through the parts,
never with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import collapse_ws, strip_ws
from .cleaning import SPELLING_COLUMNS, spelling_table


def _plain(name: str) -> Column:
    return F.lower(collapse_ws(strip_ws(name)))


def _parts(length: Column, distance: int) -> Column:
    """Number, first place and length of each even part of a text."""
    n = distance + 1

    def part(i: Column) -> Column:
        start = F.floor(i * length / n)
        return F.struct(i.alias("part"), start.alias("start"), (F.floor((i + 1) * length / n) - start).alias("size"))

    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), part)


def near_names(spellings: DataFrame, known: DataFrame, distance: int = 2) -> DataFrame:
    """Every pair of a spelling (field, spelling) and a known name (field, known)
    of its field with at most ``distance`` insertions, deletions and replacements
    between them, not counting case and extra white space: field, spelling, known
    and distance."""
    names = known.distinct().withColumn("_known", _plain("known")).withColumn("length", F.length("_known"))
    listed = (names.withColumn("_p", F.explode(_parts(F.col("length"), distance)))
              .select("field", "known", "_known", "length", "_p.part", F.expr("substr(_known, _p.start + 1, _p.size)").alias("text")))
    moves = F.sequence(F.lit(-distance), F.lit(distance))
    asked = (spellings.select("field", "spelling").distinct().withColumn("_spelling", _plain("spelling"))
             .withColumn("length", F.explode(F.transform(moves, lambda m: F.length("_spelling") + m))).where("length >= 0")
             .withColumn("_p", F.explode(_parts(F.col("length"), distance)))
             .withColumn("_start", F.explode(F.transform(moves, lambda m: F.col("_p.start") + m)))
             .where("_start >= 0 AND _start + _p.size <= length(_spelling)")
             .select("field", "spelling", "_spelling", "length", "_p.part", F.expr("substr(_spelling, _start + 1, _p.size)").alias("text"))
             .distinct())
    pairs = asked.join(listed, ["field", "length", "part", "text"])
    return (pairs.withColumn("distance", F.levenshtein("_spelling", "_known", distance).cast("long"))
            .where("distance >= 0").select("field", "spelling", "known", "distance").distinct())


def spelling_matches(raw: DataFrame, aliases: DataFrame, dims: dict[str, DataFrame], distance: int = 2) -> DataFrame:
    """Known names within ``distance`` edits of each cleaned value that is not
    itself a known name, with the number of uploaded rows that have it.

    Known are the canonical names of the alias list and, for products, the stored
    ones. ``dims`` maps category, branch, payment and product to stored dimensions
    with a ``name``; names that only the warehouse has count 0 rows."""
    fields = {column: field or column for column, field in SPELLING_COLUMNS.items()}
    counts = (raw.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in fields])).alias("v"))
              .select("v.*").where("raw_value IS NOT NULL").groupBy("column", "raw_value").agg(F.count("*").alias("rows")))
    field = F.element_at(F.create_map(*[F.lit(x) for pair in fields.items() for x in pair]), F.col("column"))
    uploaded = counts.join(spelling_table(raw, aliases), ["column", "raw_value"]).select(field.alias("field"), F.col("clean_value").alias("spelling"), "rows")
    known = aliases.select("field", F.col("canonical").alias("known"))
    found = uploaded
    for name, dim in dims.items():
        names = dim.where("name IS NOT NULL").select(F.lit(name).alias("field"), "name")
        if name == "product":
            known = known.where("field != 'product'").unionByName(names.withColumnRenamed("name", "known"))
        else:
            found = found.unionByName(names.select("field", F.col("name").alias("spelling"), F.lit(0).cast("long").alias("rows")))
    known = known.where("known IS NOT NULL").distinct()
    unlisted = (found.groupBy("field", "spelling").agg(F.sum("rows").alias("rows"))
                .join(known.withColumnRenamed("known", "spelling"), ["field", "spelling"], "left_anti"))
    return near_names(unlisted, known, distance).join(unlisted, ["field", "spelling"]).select("field", "spelling", "known", "distance", "rows")
