"""Print column values as prompt text, as native column expressions.

Integers print in decimal, doubles in the shortest text that reads back
as the same double with at least one digit after the point and never in
exponent form, booleans as ``True``/``False``. Missing values print as
``None`` (NULL) and ``nan`` (NaN) in prompt text; comparison reports use
NULL for both instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark prints doubles outside [1e-3, 1e7) as <digit>.<digits>E<exponent>.
_EXP_FORM = r"^([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a finite double, without exponent."""
    s = x.cast("string")
    negative = s.startswith("-")
    a = F.when(negative, F.substr(s, F.lit(2))).otherwise(s)
    lead = F.regexp_extract(a, _EXP_FORM, 1)
    frac = F.regexp_extract(a, _EXP_FORM, 2)
    exp = F.regexp_extract(a, _EXP_FORM, 3).cast("int")
    digits = F.concat(lead, frac)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(digits, "0+$", ""))
    whole = F.length(digits) <= exp + 1
    large = F.when(whole, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0"))).otherwise(
        F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2))
    )
    body = F.when(~a.contains("E"), a).when(exp < 0, small).otherwise(large)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def _double_text(x: Column, nan_text: Column) -> Column:
    infinite = F.abs(x) == F.lit(float("inf"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), nan_text)
        .when(infinite, F.when(x > 0, F.lit("inf")).otherwise(F.lit("-inf")))
        .otherwise(plain_double_text(x))
    )


def prompt_text(x: Column, dtype: T.DataType) -> Column:
    """Text of a value as a prompt shows it; never NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = _double_text(x.cast("double"), F.lit("nan"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(x, F.lit("True")).when(~x, F.lit("False"))
    elif isinstance(dtype, T.StringType):
        text = x
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit("None"))


def report_text(x: Column, dtype: T.DataType) -> Column:
    """Text of a value for difference reports; NULL and NaN give NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _double_text(x.cast("double"), F.lit(None).cast("string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(x, F.lit("True")).when(~x, F.lit("False"))
    if isinstance(dtype, T.StringType):
        return x
    return x.cast("string")
