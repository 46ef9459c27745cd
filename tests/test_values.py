"""Value text classification, parsing and JVM-style printing."""

from __future__ import annotations

import math
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterseries.functions.values import bad_reason, format_value, is_good, parse_value

CASES = [
    ("123.45", 123.45, None), ("1.2345E2", 123.45, None), (" 12 ", 12.0, None), ("+1.5e-2", 0.015, None),
    ("-7", -7.0, None), ("12,30", None, "not_a_number"), ("NaN", None, "not_a_number"), ("--", None, "not_a_number"),
    ("err", None, "not_a_number"), ("null", None, "not_a_number"), ("n/a", None, "not_a_number"),
    ("", None, "empty"), ("   ", None, "empty"), (None, None, "null"), ("１２", None, "not_a_number"),
    ("1.", None, "not_a_number"), (".5", None, "not_a_number"), ("0x1p3", None, "not_a_number"),
    ("1.5d", None, "not_a_number"),
]


def test_parse_and_reasons(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "v string")
    out = df.select("v", parse_value("v").alias("p"), bad_reason("v").alias("r"), is_good("v").alias("g")).collect()
    for (text, parsed, reason), row in zip(CASES, out):
        assert row.p == parsed, text
        assert row.r == reason, text
        assert row.g == (reason is None), text


def jvm_layout(x: float) -> str:
    """Independent rule: shortest round-trip digits, plain in [1e-3, 1e7), else d.dddE<exp>.

    For each digit count the two neighbouring decimals are tried, so the
    shortest string is found even where plain rounding does not read back.
    """
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    exact = Decimal(abs(x))
    digits, exp = None, None
    for k in range(1, 18):
        e = exact.adjusted()
        unit = Decimal(1).scaleb(e - k + 1)
        found = [c for c in (exact.quantize(unit, ROUND_FLOOR), exact.quantize(unit, ROUND_CEILING))
                 if float(c) == abs(x)]
        if found:
            best = min(found, key=lambda c: abs(c - exact))
            sign_, ds, ex = best.as_tuple()
            text = "".join(map(str, ds)).rstrip("0") or "0"
            digits, exp = text, ex + len(ds) - 1
            break
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = (digits + "0" * (exp + 1))[:exp + 1]
            frac = digits[exp + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_known_texts(spark):
    df = spark.createDataFrame([(3.0,), (1e7,), (0.1 + 0.2,), (1.2345e-4,), (-0.0,), (0.001,), (9999999.0,), (-5.5,)], "x double")
    assert [r.t for r in df.select(format_value("x").alias("t")).collect()] == [
        "3.0", "1.0E7", "0.30000000000000004", "1.2345E-4", "-0.0", "0.001", "9999999.0", "-5.5"]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_format_matches_independent_rule_and_round_trips(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", format_value("x").alias("t")).collect()
    for r in rows:
        assert r.t == jvm_layout(r.x)
        assert float(r.t) == r.x


def test_power_of_two_tie_is_shortest(spark):
    df = spark.createDataFrame([(2.0 ** -24,)], "x double")
    assert df.select(format_value("x")).first()[0] == "5.960464477539063E-8"


def test_line_break_after_a_number_is_not_good(spark):
    rows = spark.createDataFrame([("12.5\n",), ("12.5",), (" 12.5 ",)], "v string").select(is_good("v").alias("g")).collect()
    assert [r.g for r in rows] == [False, True, True]
