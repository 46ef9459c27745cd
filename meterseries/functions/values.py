"""Reading values: text to double, good/bad classification and JVM-style printing.

Meters deliver energy as text.  A text is *good* when, after trimming spaces,
it is an optional sign, ASCII digits, an optional fraction and an optional
exponent.  Everything else (SQL NULL, empty text, ``NaN``, decimal commas,
full-width digits, words) is *bad*.  All checks are built-in expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted number syntax: [sign]digits[.digits][(e|E)[sign]digits].
GOOD_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with leading and trailing spaces removed."""
    return F.trim(_col(c))


def is_good(c: Column | str) -> Column:
    """True for good number text, False for bad text, False for NULL."""
    return F.coalesce(trimmed(c).rlike(GOOD_NUMBER), F.lit(False))


def parse_value(c: Column | str, on_bad: str = "null") -> Column:
    """Parse value text to a double.

    ``on_bad="null"`` gives NULL for bad text; ``on_bad="error"`` fails the
    job on the first bad text that is evaluated, as a strict loader would.
    """
    good = is_good(c)
    parsed = F.when(good, trimmed(c).try_cast("double"))
    if on_bad == "null":
        return parsed
    if on_bad == "error":
        return F.when(good, parsed).otherwise(
            F.raise_error(F.concat(F.lit("bad value text: "), F.coalesce(_col(c), F.lit("NULL"))))
        )
    raise ValueError(f"on_bad must be 'null' or 'error', not {on_bad!r}")


def bad_reason(c: Column | str) -> Column:
    """Why a value text is bad: 'null', 'empty' or 'not_a_number'; NULL when good."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(trimmed(c) == "", F.lit("empty"))
        .when(~is_good(c), F.lit("not_a_number"))
    )


def _jvm_text(x: float) -> str:
    """Shortest round-trip digits of ``x``, laid out as the JVM prints doubles.

    ``repr`` of a Python float is the shortest digit string that reads back
    as the same double; this only moves the decimal point and exponent.
    """
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    r = repr(abs(x))
    mant, _, e = r.partition("e")
    whole, _, frac = mant.partition(".")
    all_digits = whole + frac
    stripped = all_digits.lstrip("0")
    exponent = (int(e) if e else 0) + len(whole) - 1 - (len(all_digits) - len(stripped))
    digits = stripped.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        point = exponent + 1
        if point <= 0:
            text = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
        return sign + text
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def _format_batch(xs: pd.Series) -> pd.Series:
    return xs.map(_jvm_text)


def _format_udf():
    # Ship this module's helpers to executors by value, so they need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.pandas_udf(_format_batch, T.StringType())


def format_value(c: Column | str, exact: bool = True) -> Column:
    """Print doubles as the JVM prints them (``3.0``, ``1.0E7``, ``0.30000000000000004``).

    ``exact=True`` computes the shortest round-trip digits in an Arrow-batched
    helper, which is correct on every JVM.  ``exact=False`` uses Spark's own
    cast, which is the same text on JVMs whose ``Double.toString`` is shortest
    (Java 19 and later) and stays fully inside code generation.
    """
    c = _col(c).cast("double")
    if not exact:
        return c.cast("string")
    return F.when(c.isNotNull(), _format_udf()(c))
