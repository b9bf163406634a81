"""Column shaping: split text into fields, type, project and reorder columns.

These are pure transformations; they trigger no Spark action, so the same
function serves a batch and a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from relayline.functions.numbers import parse_number


def schema_of(spark: SparkSession, schema: StructType | str) -> StructType:
    """A StructType from a StructType or a DDL string such as ``id BIGINT, name STRING``."""
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def type_of(spark: SparkSession, name: DataType | str) -> DataType:
    """A DataType from a DataType or a type name such as ``int``."""
    if isinstance(name, DataType):
        return name
    return schema_of(spark, f"v {name}").fields[0].dataType


def split_fields(df: DataFrame, column: str, sep: str, names: list[str]) -> DataFrame:
    """Split ``column`` on the Java regex ``sep`` into nullable string columns.

    Empty fields are kept (``a,,b`` has three fields), field k fills name k,
    missing fields are NULL and extra fields are ignored. The source column is
    dropped unless it is one of the names.
    """
    parts = F.split(F.col(column), sep, -1)
    fields = [F.get(parts, i).alias(n) for i, n in enumerate(names)]
    keep = [F.col(f"`{c}`") for c in df.columns if c != column and c not in names]
    return df.select(*keep, *fields)


def field_count(column: str, sep: str) -> Column:
    """Number of ``sep``-separated fields, empty ones counted (an empty text has 1)."""
    return F.size(F.split(F.col(column), sep, -1))


def cast_columns(df: DataFrame, types: dict[str, DataType | str]) -> DataFrame:
    """Cast the named columns in place, keeping names and column order.

    Text becomes a number only when it is one (see ``relayline.functions.numbers``);
    numbers convert with ``try_cast``, so a double becomes an int by dropping its
    fraction and NaN, infinities and out-of-range values become NULL. An empty
    mapping is a no-op.
    """
    if not types:
        return df
    spark = df.sparkSession
    current = {f.name: f.dataType for f in df.schema.fields}
    wanted = {name: type_of(spark, t) for name, t in types.items()}
    missing = [n for n in wanted if n not in current]
    if missing:
        raise ValueError(f"cast_columns: no such columns {missing}")
    exprs = {}
    for name, target in wanted.items():
        col = F.col(f"`{name}`")
        if isinstance(current[name], StringType) and isinstance(target, NumericType):
            exprs[name] = parse_number(col, target)
        else:
            exprs[name] = col.try_cast(target)
    return df.withColumns(exprs)


def strict_failures(df: DataFrame, types: dict[str, DataType | str]) -> Column:
    """TRUE for rows where a present text field fails to parse as its type."""
    spark = df.sparkSession
    checks = []
    for name, t in types.items():
        target = type_of(spark, t)
        col = F.col(f"`{name}`")
        checks.append(col.isNotNull() & parse_number(col, target).isNull())
    return F.greatest(*checks) if len(checks) > 1 else checks[0]


def parse_columns(df: DataFrame, types: dict[str, DataType | str]) -> DataFrame:
    """Strict typing: like ``cast_columns`` for text, but a present field that
    does not parse, empty text included, fails the whole job when it runs.

    NULL (missing) fields stay NULL. String columns are not trimmed.
    """
    if not types:
        return df
    bad = strict_failures(df, types)
    named = ", ".join(types)
    # A filter, not a projection: Catalyst cannot prune it away, so every row
    # is checked even when the caller only counts.
    guarded = df.where(
        F.coalesce(
            F.when(bad, F.raise_error(F.lit(f"strict typing failed in columns {named}"))).cast("boolean"),
            F.lit(True),
        )
    )
    return cast_columns(guarded, types)


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep, drop and reorder columns to exactly ``columns``."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def select_exprs(df: DataFrame, select_list: str | list[str]) -> DataFrame:
    """Project with a SQL select list.

    A list is applied item by item. One string is a whole select list (commas
    inside function calls are fine) and is run as ``SELECT <list> FROM df``.
    The list is code: accept it only from trusted configuration.
    """
    if isinstance(select_list, (list, tuple)):
        return df.selectExpr(*select_list)
    return df.sparkSession.sql(f"SELECT {select_list} FROM {{src}}", src=df)


def reference_order(df: DataFrame, typed: list[str]) -> DataFrame:
    """Columns reordered with untyped (string) columns first and the typed ones
    after them, each group in its original order. Older snapshot consumers
    expect this layout."""
    rest = [c for c in df.columns if c not in typed]
    return select_columns(df, rest + [c for c in df.columns if c in typed])
