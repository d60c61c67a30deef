"""Properties: expressions agree with plain-Python statements of the same
rules on generated text, and results do not depend on partitioning."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tendero.functions.exprs import normalize_text, parse_number, title_case
from tendero.operators import analytics as an
from tendero.plans.analytics import star_sales

ALPHABET = "abcXYZ áÉñÜç09.,-+eE/ \t\n '"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_number(s):
    if s is None:
        return None
    t = s.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_title(s):
    if s is None:
        return None
    return "".join(w[0].upper() + w[1:].lower() if w[0].isalpha() else w
                   for w in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def py_normalize(s):
    return None if s is None else py_title(" ".join(s.split()))


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=80)
numbers = st.lists(st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10 ** 6, 10 ** 6).map(lambda i: f" {i} "),
    st.text(alphabet="0123456789.eE+- ,", max_size=8)), min_size=1, max_size=80)


@settings(max_examples=6, deadline=None)
@given(numbers)
def test_number_parsing(spark, values):
    assert run(spark, values, parse_number) == [py_number(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_title_case(spark, values):
    assert run(spark, values, title_case) == [py_title(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(texts)
def test_normalize_is_idempotent_and_matches(spark, values):
    once = run(spark, values, normalize_text)
    assert once == [py_normalize(v) for v in values]
    assert run(spark, once, normalize_text) == once


def test_results_do_not_depend_on_partitioning(spark, sf001):
    sales = star_sales(spark, sf001)
    for op in (an.kpis, an.abc_classification, an.product_rotation, an.sales_by_payment, an.sales_weekly):
        a = sorted(map(tuple, op(sales).collect()))
        b = sorted(map(tuple, op(sales.repartition(7, "sale_id")).collect()))
        assert a == b, op.__name__


def test_breakdowns_add_up(spark, sf001):
    sales = star_sales(spark, sf001)
    k = an.kpis(sales).first()
    assert sum(r["transactions"] for r in an.sales_by_branch(sales).collect()) == k["transactions"]
    assert sum(r["transactions"] for r in an.sales_monthly(sales).collect()) == k["transactions"]
    assert abs(sum(r["revenue"] for r in an.sales_by_category(sales).collect()) - k["revenue"]) < 0.01 * 10


DATE_RULE = re.compile(r"(\d{1,2})([/-])(\d{1,2})\2(\d{4})|(\d{4})([/-])(\d{1,2})\6(\d{1,2})")


def py_date(s):
    from datetime import datetime as dt
    if s is None:
        return None
    t = s.strip()
    m = re.fullmatch(r"(?P<d>[0-9/-]+)(?: (?P<h>\d{1,2}):(?P<mi>\d{1,2})(?::(?P<s>\d{1,2}))?)?", t)
    if not m:
        return None
    dm = DATE_RULE.fullmatch(m.group("d"))
    if not dm:
        return None
    if dm.group(1):
        day, month, year = int(dm.group(1)), int(dm.group(3)), int(dm.group(4))
    else:
        year, month, day = int(dm.group(5)), int(dm.group(7)), int(dm.group(8))
    try:
        return dt(year, month, day, int(m.group("h") or 0), int(m.group("mi") or 0), int(m.group("s") or 0))
    except ValueError:
        return None


@st.composite
def date_texts(draw):
    d, mo = draw(st.integers(0, 32)), draw(st.integers(0, 13))
    y = draw(st.integers(1990, 2030))
    sep = draw(st.sampled_from(["/", "-", "/-"]))
    s1, s2 = (sep[0], sep[-1])
    pad = draw(st.booleans())
    fmt = (lambda v: f"{v:02d}") if pad else str
    body = draw(st.sampled_from([f"{fmt(d)}{s1}{fmt(mo)}{s2}{y}", f"{y}{s1}{fmt(mo)}{s2}{fmt(d)}"]))
    if draw(st.booleans()):
        h, mi, se = draw(st.integers(0, 25)), draw(st.integers(0, 61)), draw(st.integers(0, 61))
        body += draw(st.sampled_from([f" {h}:{mi:02d}", f" {h}:{mi:02d}:{se:02d}", f"  {h}:{mi:02d}"]))
    return draw(st.sampled_from(["", " ", "\t"])) + body + draw(st.sampled_from(["", " "]))


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts(), min_size=20, max_size=80))
def test_date_parsing(spark, values):
    from tendero.functions.exprs import parse_sale_ts
    assert run(spark, values, parse_sale_ts) == [py_date(v) for v in values]
