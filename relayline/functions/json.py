"""Strict JSON field access through Spark's VARIANT type.

``try_parse_json`` parses each text once into a VARIANT, JVM-side. A text is
*one JSON object* when, blanks around it aside, it holds exactly one JSON
value and that value is an object. The check puts the text and an end mark
into ``[...]`` and requires an array of exactly these two, which rejects
trailing content (``{...} {...}``, ``{...}]``) that a plain parse would ignore.

Field getters return a value only when the JSON type fits: ``json_long`` needs
a JSON integer, ``json_string`` a JSON string, ``json_double`` any JSON number.
Anything else, a missing field or JSON null included, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "end of line 7f1c"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text) -> Column:
    """VARIANT of the single JSON object in ``text``, else NULL."""
    wrapped = _wrapped(_col(text))
    return F.when(_holds_one_object(_col(text), wrapped), F.variant_get(wrapped, "$[0]", "variant"))


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def _holds_one_object(text: Column, wrapped: Column) -> Column:
    ends = F.try_variant_get(wrapped, "$[1]", "string") == END_MARK
    return text.rlike(r"^\s*\{") & F.coalesce(ends, F.lit(False)) & F.variant_get(wrapped, "$[2]", "variant").isNull()


def json_field(obj: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); NULL when absent."""
    return F.variant_get(obj, path, "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_long(obj: Column, path: str) -> Column:
    """BIGINT when the value is a JSON integer within range, else NULL."""
    v = json_field(obj, path)
    return F.when(_kind(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def json_int(obj: Column, path: str) -> Column:
    """INT when the value is a JSON integer within the INT range, else NULL."""
    v = json_field(obj, path)
    return F.when(_kind(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def json_string(obj: Column, path: str) -> Column:
    """The decoded text when the value is a JSON string, else NULL."""
    v = json_field(obj, path)
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def json_double(obj: Column, path: str) -> Column:
    """DOUBLE when the value is any JSON number, else NULL."""
    v = json_field(obj, path)
    k = _kind(v)
    is_number = k.isin(*_INTEGER_TYPES) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def json_struct_strings(obj: Column, path: str, fields: list[str]) -> Column:
    """A struct of string fields when the value is a JSON object, else NULL.

    Each field is its JSON string, NULL when missing or of another type.
    """
    v = json_field(obj, path)
    return F.when(
        _kind(v).startswith("OBJECT"),
        F.struct(*[json_string(v, f"$.{name}").alias(name) for name in fields]),
    )


def json_array_strings(obj: Column, path: str) -> Column:
    """An array of strings when the value is a JSON array, else NULL.

    Elements that are not JSON strings become NULL elements.
    """
    v = json_field(obj, path)
    items = F.try_variant_get(v, "$", "array<variant>")
    return F.when(
        _kind(v).startswith("ARRAY"),
        F.transform(items, lambda x: F.when(_kind(x) == "STRING", F.variant_get(x, "$", "string"))),
    )


def with_json_object(df, text: str, alias: str = "_obj", barrier: bool = True):
    """``df`` plus a column ``alias``: the VARIANT of the single JSON object in
    ``text``, else NULL.

    The text is parsed once into a column that the object check then reads
    three times; Catalyst keeps the two projections apart because merging them
    would repeat the parse. With ``barrier`` the result comes out of a one-row
    ``inline``, so a later filter on ``alias`` stays above it instead of being
    rewritten into a parse at the scan (below any repartition that spreads the
    parsing); callers that add their own barrier can skip it.
    """
    wrapped = f"{alias}_wrapped"
    carried = [F.col(f"`{c}`") for c in df.columns]
    staged = df.select(*carried, _wrapped(F.col(text)).alias(wrapped))
    w = F.col(wrapped)
    first = F.variant_get(w, "$[0]", "variant")
    is_object = _holds_one_object(F.col(text), w)
    if not barrier:
        return staged.select(*carried, F.when(is_object, first).alias(alias))
    return staged.select(*carried, F.inline(F.array(F.struct(F.when(is_object, first).alias(alias)))))
