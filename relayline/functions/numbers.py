"""Strict text-to-number parsing and shortest round-trip double text.

Spark's ``try_cast`` is lenient in ways a declared schema usually is not: it
accepts ``1d``, ``inf`` or inner blanks depending on the type. The parsers
here first check the trimmed text against the accepted grammar and only then
cast, so anything outside the grammar becomes NULL:

* integers: an optional sign and digits, within the range of the type;
* doubles: decimal or scientific notation, ``NaN``, ``Infinity``.

Only spaces are trimmed; other characters are part of the field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    r"|^NaN\z|^[+-]?Infinity\z"
)


# The smallest positive normal double; below it precision drops digit by digit.
SMALLEST_NORMAL = 2.2250738585072014e-308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text) -> Column:
    """Trimmed text as BIGINT, NULL unless it is a sign and digits in range."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(text) -> Column:
    """Trimmed text as INT, NULL unless it is a sign and digits in range."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(text) -> Column:
    """Trimmed text as DOUBLE: decimal, scientific, NaN or Infinity, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def parse_number(text, data_type: DataType | str) -> Column:
    """Strictly parse text into a numeric type; non-numeric types pass through."""
    name = data_type if isinstance(data_type, str) else data_type.simpleString()
    name = {"long": "bigint", "integer": "int"}.get(name, name)
    if isinstance(data_type, (LongType,)) or name == "bigint":
        return parse_long(text)
    if isinstance(data_type, (IntegerType,)) or name == "int":
        return parse_int(text)
    if isinstance(data_type, (ShortType, ByteType)) or name in ("smallint", "tinyint"):
        t = F.trim(_col(text))
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(name))
    if isinstance(data_type, (DoubleType, FloatType)) or name in ("double", "float"):
        return parse_double(text).cast(name)
    return _col(text).try_cast(name)


def _scientific_to_plain(s: Column) -> Column:
    """Rewrite ``-d.dddE±n`` / ``d.ddde+nn`` as plain decimal with a fraction.

    ``s`` should be a bound (lambda) variable: it is referenced several times.
    """
    pattern = r"^(-?)([0-9])(?:\.([0-9]*))?[eE]([+-]?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(
        F.regexp_extract(s, pattern, 2),
        F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", ""),
    )
    point = F.regexp_extract(s, pattern, 4).cast("int") + F.lit(1)

    def build(d: Column) -> Column:
        n = F.length(d)
        return (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), d))
            .when(point >= n, F.concat(d, F.repeat(F.lit("0"), point - n), F.lit(".0")))
            .otherwise(F.concat(F.substr(d, F.lit(1), point), F.lit("."), F.substr(d, point + 1)))
        )

    body = F.transform(F.array(digits), build)[0]
    return F.concat(sign, body)


def double_text(value) -> Column:
    """Shortest round-trip text of a double, plain notation, one fraction digit
    at least: ``69.2``, ``100.0``, ``-0.0``, ``10000000.0``, ``NaN``,
    ``Infinity``.

    For normal doubles Java prints the shortest digits whenever it prints at
    most 15 significant digits (two different 15-digit decimals never share a
    normal double), so that text is used directly, and rewritten to plain
    notation when Java chose scientific. Longer outputs, where older JVMs may
    add a digit, and subnormal values, which carry fewer digits of precision,
    are replaced by the first of 1..17 significant digits that parses back to
    the same double.
    """
    v = _col(value).cast("double")
    java = v.cast("string")
    mantissa = F.regexp_replace(F.regexp_replace(java, "[eE].*$", ""), "[-.]", "")
    significant = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))

    def searched(x: Column) -> Column:
        return F.coalesce(
            *[
                F.when(
                    F.format_string(f"%.{p - 1}e", x).try_cast("double") == x,
                    F.format_string(f"%.{p - 1}e", x),
                )
                for p in range(1, 18)
            ]
        )

    trusted = (significant <= 15) & (F.abs(v) >= F.lit(SMALLEST_NORMAL))
    short = F.when(trusted, java).otherwise(F.transform(F.array(v), searched)[0])
    as_plain = F.transform(
        F.array(short),
        lambda s: F.when(s.rlike("[eE]"), _scientific_to_plain(s)).otherwise(s),
    )[0]
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == float("inf"), F.lit("Infinity"))
        .when(v == float("-inf"), F.lit("-Infinity"))
        .when(~java.contains("E") & trusted, java)
        .otherwise(as_plain)
    )
