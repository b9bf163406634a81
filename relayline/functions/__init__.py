"""Column expressions shared by sources, operators and sinks.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from relayline.functions.numbers import (
    double_text,
    parse_double,
    parse_int,
    parse_long,
    parse_number,
)
from relayline.functions.json import (
    json_array_strings,
    json_double,
    json_field,
    json_int,
    json_long,
    json_object,
    json_string,
    json_struct_strings,
)

__all__ = [
    "double_text",
    "parse_double",
    "parse_int",
    "parse_long",
    "parse_number",
    "json_array_strings",
    "json_double",
    "json_field",
    "json_int",
    "json_long",
    "json_object",
    "json_string",
    "json_struct_strings",
]
