"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation (the title-case helper uses higher-order functions, which are
interpreted but still run in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures stored as doubles mostly carry a few decimals. Those that this type
# holds unchanged are summed in it, so totals don't depend on partition order.
EXACT_MEASURE = "decimal(28,9)"

# Leading/trailing whitespace of every Unicode kind (space, tab, newline,
# no-break space, ...).
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent; whitespace around it.
NUMBER_PATTERN = r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"

# Accepted date-time text: d/M/yyyy, d-M-yyyy (day first) or yyyy-M-d,
# yyyy/M/d (year first), optionally followed by one space and H:mm[:ss], and
# whitespace around it. The last branch takes any other text whole, with no groups.
DATE_PATTERN = (
    r"(?U)\A\s*(?:([0-9]{1,2})([/-])([0-9]{1,2})\2([0-9]{4})|([0-9]{4})([/-])([0-9]{1,2})\6([0-9]{1,2}))"
    r"( [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?\s*\z|(?s:\A.*\z)"
)
# Year, month, day and time of either branch; "--" for other text.
DATE_PARTS = "$4$5-$3$7-$1$8$9"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x: Column | str, n: int) -> Column:
    """Round half to even at ``n`` places by scaling the double, as
    ``rint(x * 10**n) / 10**n``: 4.125 gives 4.12 and 1.015 gives 1.01."""
    scale = float(10 ** n)
    return F.rint(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def sum0(x: Column | str) -> Column:
    """Sum that is 0 instead of null when every value is null."""
    return F.coalesce(F.sum(x), F.lit(0))


def money_sum(x: Column | str) -> Column:
    """Exact sum of a decimal money column, 0 when none, as a double."""
    return F.coalesce(F.sum(col(x)), F.lit(0)).cast("double")


def measure_parts(x: Column | str) -> tuple[Column, Column]:
    """A double measure as a decimal if that holds it unchanged, else as it is:
    tiny fractions, thirds and huge numbers. One of the two is always null."""
    exact = col(x).try_cast(EXACT_MEASURE)
    same = F.coalesce(exact.cast("double") == col(x), F.lit(False))
    return F.when(same, exact), F.when(~same, col(x))


def joined_sum(exact: Column | str, rest: Column | str) -> Column:
    """Sum of both parts of a measure; null when there are no values."""
    return F.coalesce(F.sum(exact).cast("double") + F.coalesce(F.sum(rest), F.lit(0.0)), F.sum(rest))


def whole_sum(exact: Column | str, rest: Column | str) -> Column:
    """Sum of both parts of a measure, cut to a whole number: 0 when there are
    no values, null when no bigint can hold it."""
    total = F.coalesce(joined_sum(exact, rest), F.lit(0.0)).try_cast("long")
    return F.when(F.count(rest) == 0, F.coalesce(F.sum(exact), F.lit(0)).try_cast("long")).otherwise(total)


def exact_sum(x: Column | str) -> Column:
    """Sum of a double measure of any size, computed in decimal as far as
    decimals hold its values."""
    return joined_sum(*measure_parts(x))


def money_mean(x: Column | str) -> Column:
    """Mean of the non-null values of a decimal money column as a double
    (``avg`` of a decimal would keep only six places)."""
    return F.try_divide(F.sum(col(x)).cast("double"), F.count(col(x)).cast("double"))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of every Unicode kind
    (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Replace each run of Unicode whitespace by one space."""
    return F.regexp_replace(col(c), _INNER_WS, " ")


def title_case(c: Column | str) -> Column:
    """Title case by letter runs: in every run of letters (any script) the
    first letter is upper case and the rest lower; digits, punctuation and
    spaces stay and end a run. ``coca-cola 1.5l`` gives ``Coca-Cola 1.5L``
    where ``initcap`` would give ``Coca-cola 1.5l``. Null stays null."""
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.array_join(fixed, "")


def normalize_text(c: Column | str) -> Column:
    """Strip, collapse inner whitespace and title-case a product name."""
    return title_case(collapse_ws(strip_ws(c)))


def parse_number(c: Column | str) -> Column:
    """Read a text cell as a double; anything but a plain decimal number
    (decimal commas, units, currency signs, NaN, inf, type suffixes, empty
    text) becomes null, and so does a value too large for a double.

    One match strips, checks and reads the cell, as tables have several for each row."""
    v = F.regexp_extract(col(c), NUMBER_PATTERN, 1).try_cast("double")
    return F.nullif(F.nullif(v, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_sale_ts(c: Column | str) -> Column:
    """Read day-first (``d/M/yyyy``, ``d-M-yyyy``) or year-first
    (``yyyy-M-d``, ``yyyy/M/d``) text with an optional ``H:mm[:ss]`` as a
    timestamp without zone. Impossible dates and any other text give null.

    One match puts the parts in the order that a cast reads."""
    return F.regexp_replace(col(c), DATE_PATTERN, DATE_PARTS).try_cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    return F.to_date(col(c))


def week_start(c: Column | str) -> Column:
    """The Monday of the week holding ``c``."""
    return F.to_date(F.date_trunc("week", col(c)))


def month_start(c: Column | str) -> Column:
    return F.to_date(F.date_trunc("month", col(c)))


def days_elapsed(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed between two timestamps, fractions dropped."""
    return F.timestamp_diff("DAY", col(start), col(end))


def lineage_struct() -> Column:
    return F.struct(F.col("file_id"), F.col("row_pos"))


# Lineage (file_id, row_pos) packed into one decimal(38,0) that sorts the same
# way: file_id * 10^19 + row_pos, with 0 <= row_pos < 10^19. A min over it is
# a fixed-width aggregate, so Spark can hash-aggregate instead of sorting.
def _lineage_scale() -> Column:
    return F.lit(str(10 ** 19)).cast("decimal(20,0)")


def lineage_key() -> Column:
    return (F.col("file_id").cast("decimal(38,0)") * _lineage_scale()
            + F.col("row_pos").cast("decimal(38,0)")).cast("decimal(38,0)")


def lineage_file(key: Column | str) -> Column:
    return F.floor(col(key) / _lineage_scale()).cast("long")


def lineage_row(key: Column | str) -> Column:
    whole = F.floor(col(key) / _lineage_scale()).cast("decimal(38,0)") * _lineage_scale()
    return (col(key) - whole).cast("long")
