import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillpace.functions import (
    format_mmss,
    glob_to_regex,
    html_escape,
    matches_nonstop,
    stable_sum,
    merged_sums,
    normalize_name,
    parse_plain_number,
    parse_wallclock,
    round_half_even,
    sum_to_double,
)


def one_column(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_name(spark):
    cases = {
        "  Mary-Lou  Q. ": "marylou q",
        "Ann B .": "ann b ",
        "José Ñ": "josé ñ",
        "\tA_b C\n": "a_b c",
        "Kip <Lead>": "kip lead",
        "  CAIGOL ROUNSTIM.  ": "caigol rounstim",
        "Suhouk Vokshine!": "suhouk vokshine",
        "O'Brien  Ann": "obrien ann",
        None: "",
    }
    got = one_column(spark, list(cases), normalize_name)
    assert got == list(cases.values())


def test_parse_plain_number(spark):
    cases = {
        "1.5": 1.5, "2": 2.0, " 1.25 ": 1.25, "1.5E0": 1.5, "-0.4": -0.4, "1,5": None, "N/A": None,
        "#VALUE!": None, "NaN": None, "inf": None, "": None, None: None, "1e400": None, ".5": None, "1.": None, "+2.5e1": 25.0,
    }
    assert one_column(spark, list(cases), parse_plain_number) == list(cases.values())


def test_parse_wallclock(spark):
    cases = {
        "2026-03-04 15:04:05": dt.datetime(2026, 3, 4, 15, 4, 5),
        "2026-03-04T15:04:05": dt.datetime(2026, 3, 4, 15, 4, 5),
        "03/04/2026 15:04": dt.datetime(2026, 3, 4, 15, 4, 0),
        "03/04/2026 03:04:05 PM": dt.datetime(2026, 3, 4, 15, 4, 5),
        "03/04/2026 12:04:05 AM": dt.datetime(2026, 3, 4, 0, 4, 5),
        "03/04/2026 12:04:05 PM": dt.datetime(2026, 3, 4, 12, 4, 5),
        " 2026-03-04 15:04:05 ": None,
        "2026-03-04 15:04:05\n": None,
        "2026-03-04 15:59:60": None,
        "03/04/2026 03:59:60 PM": None,
        "N/A": None,
        "0000-00-00 00:00:00": None,
        "2026-02-30 10:00:00": None,
        "2026-03-04 15:04:05.5": None,
        "3/4/2026 15:04": None,
        "2026-3-4 15:04:05": None,
        None: None,
    }
    assert one_column(spark, list(cases), parse_wallclock) == list(cases.values())


def test_format_mmss(spark):
    cases = {89.9: "1:29", 90.0: "1:30", 90.6: "1:30", 222.0: "3:42", 330.0: "5:30", 7325.0: "122:05",
             -24.0: "-1:36", None: ""}
    assert one_column(spark, list(cases), format_mmss, "v double") == list(cases.values())


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1, 64), (3447 * 0 + 5, 3447), (4, 2760), (40, 20)], "a long, t long")
    got = [r[0] for r in df.select(round_half_even(F.col("a") / F.col("t") * 100.0, 3)).collect()]
    assert got == [1.562, 0.145, 0.145, 200.0]
    conv = [r[0] for r in df.select(round_half_even(F.col("a") / F.col("t"), 4)).collect()]
    assert conv[1:3] == [0.0015, 0.0014]


def test_sums_have_no_cap_and_do_not_depend_on_order(spark):
    def total(values):
        df = spark.createDataFrame([(k % 3, v) for k, v in enumerate(values)], "k int, v double")
        direct = df.agg(sum_to_double(stable_sum(F.col("v"))).alias("s")).first()[0]
        parts = df.groupBy("k").agg(stable_sum(F.col("v")).alias("s"))
        assert parts.agg(sum_to_double(merged_sums(F.col("s")))).first()[0] == direct
        return direct

    # 0.1 + 0.2 + 0.3 summed in millionths is exactly 0.6, unlike a double sum.
    for values in ([0.1, 0.2, 0.3], [107.9, 0.1, 0.2, 0.3, -12.345678, 1e-6, None], [-0.5, -999_999.9, 1e7, 3.0], [1e26, 1.0], [1e300, -7.25, None],
                   [1e19, 1.5, -1e19], [1e15, 1e20, -1.0], [1.7e308], [None, None]):
        exact = float(sum(Fraction(round(Fraction(v) * 10**6), 10**6) for v in values if v is not None))
        assert total(values) == total(values[::-1]) == pytest.approx(exact, rel=1e-15)


def test_nonstop_pattern(spark):
    cases = {"NONSTOP": True, "non  stop": True, "Express Non Stop": True, "Non-Stop": False, None: False}
    assert one_column(spark, list(cases), matches_nonstop) == list(cases.values())


def test_html_escape(spark):
    # Made-up staff names for the test.
    cases = {"A <b>": "A &lt;b&gt;", "Tom & Jo": "Tom &amp; Jo", "O'Neil \"J\"": "O'Neil \"J\""}
    assert one_column(spark, list(cases), html_escape) == list(cases.values())


@pytest.mark.parametrize("name,default,documented", [
    ("Fee_Donation_Transactions_2026.xlsx", True, False),
    ("Fee _ Donation Transactions 2026.xlsx", False, True),
    ("fee_Donation_Transactions.xlsx", False, False),
    ("Fee_Transactions.xlsx.bak", False, False),
])
def test_fee_patterns(name, default, documented):
    import re

    from tillpace.config import DEFAULT_FEE_PATTERN, DOCUMENTED_FEE_PATTERN

    assert bool(re.match(glob_to_regex(DEFAULT_FEE_PATTERN), name)) == default
    assert bool(re.match(glob_to_regex(DOCUMENTED_FEE_PATTERN), name)) == documented
