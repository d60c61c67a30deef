"""Edge cases of the cleaning expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tendero.functions.exprs import normalize_text, parse_number, parse_sale_ts, rnd, title_case


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    vals = ["03/02/2025", "2025-02-03", "3-2-2025 10:00", "31/02/2025", "2025/2/3", " 03/02/2025 ",
            "45678", "sin fecha", "#N/A", "", None, "2025-02-03 10:11:12", "3/2/2025 25:00",
            "03/02/2025 10:00:60", "03/02-2025"]
    got = one_col(spark, vals, parse_sale_ts)
    d = datetime(2025, 2, 3)
    assert got == [d, d, datetime(2025, 2, 3, 10), None, d, d, None, None, None, None, None,
                   datetime(2025, 2, 3, 10, 11, 12), None, None, None]


def test_numbers(spark):
    vals = [" 2 ", "1e2", "1,5", "1d", "NaN", "-5", "+3.5", ".5", "3.", "S/ 4.50", "inf", "", None,
            "1_000", "4.50", "1e999", " 7\t"]
    got = one_col(spark, vals, parse_number)
    assert got == [2.0, 100.0, None, None, None, -5.0, 3.5, 0.5, 3.0, None, None, None, None,
                   None, 4.5, None, 7.0]


def test_a_cell_is_matched_once(spark):
    df = spark.createDataFrame([("1",)], "v string")
    for parse in (parse_number, parse_sale_ts):
        plan = df.select(parse("v"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("(v#") == 1, plan


def test_title_case(spark):
    vals = ["agua con-gas 1.5l", "arroz lumbre 5kg", "NOVA   PUERTO", " frutas ", "ÑANDÚ ÁGIL", None, ""]
    got = one_col(spark, vals, title_case)
    assert got == ["Agua Con-Gas 1.5L", "Arroz Lumbre 5Kg", "Nova   Puerto", " Frutas ", "Ñandú Ágil", None, ""]


def test_normalize_product(spark):
    vals = [" LECHE  400G ", "leche\t400g\n", "leche 400g", "   ", None]
    got = one_col(spark, vals, normalize_text)
    assert got == ["Leche 400G", "Leche 400G", "Leche 400G", "", None]
    again = one_col(spark, got, normalize_text)
    assert again == got


def test_half_even_rounding(spark):
    got = one_col(spark, [4.125, 1.015, 0.475, 2.5], lambda c: rnd(c, 2), "double")
    # 0.475 * 100 is exactly 47.5 in doubles, which rounds to the even 48.
    assert got == [4.12, 1.01, 0.48, 2.5]
