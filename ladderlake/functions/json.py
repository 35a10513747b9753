"""Type tests on semi-structured JSON values held as Spark ``VARIANT``.

Ladder responses arrive as JSON text. Parsing them with ``try_parse_json`` keeps the
JSON token type of every leaf, so a contract can tell the string ``"7"`` from the
number ``7`` and an integral ``3.0`` from ``3.5`` - distinctions that ``from_json``
with a fixed schema erases.

The tests are written as Spark SQL expression text over SQL operands (column names
or expressions) and wrapped with ``F.expr``: a contract with dozens of fields then
builds in a handful of calls into the JVM rather than thousands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT')"
_FLOAT_TYPES = "('DOUBLE', 'FLOAT')"
_DIGITS = "'^-?[0-9]+$'"


def field_sql(obj: str, name: str) -> str:
    """The child ``name`` of a JSON object as a variant; SQL NULL when absent."""
    return f"try_variant_get({obj}, '$.{name}', 'variant')"


def type_sql(v: str) -> str:
    """The JSON type name of a variant, e.g. ``BIGINT``, ``DECIMAL(2,1)``, ``STRING``."""
    return f"schema_of_variant({v})"


def present_sql(v: str) -> str:
    """The value exists and is not JSON ``null``."""
    return f"({v} IS NOT NULL AND NOT is_variant_null({v}))"


def string_sql(v: str, t: str | None = None) -> str:
    return f"({t or type_sql(v)} = 'STRING')"


def number_sql(v: str, t: str | None = None) -> str:
    t = t or type_sql(v)
    return f"({t} IN {_INTEGER_TYPES} OR {t} LIKE 'DECIMAL%' OR {t} IN {_FLOAT_TYPES})"


def array_sql(v: str, t: str | None = None) -> str:
    return f"({t or type_sql(v)} LIKE 'ARRAY%')"


def object_sql(v: str, t: str | None = None) -> str:
    return f"({t or type_sql(v)} LIKE 'OBJECT%')"


def integer_sql(v: str, t: str | None = None) -> str:
    """A whole number that fits a bigint: an integer, an integral float or a digit string."""
    t = t or type_sql(v)
    as_long = f"try_variant_get({v}, '$', 'bigint')"
    as_double = f"try_variant_get({v}, '$', 'double')"
    as_text = f"try_variant_get({v}, '$', 'string')"
    return (f"coalesce({t} IN {_INTEGER_TYPES}"
            f" OR (({t} LIKE 'DECIMAL%' OR {t} IN {_FLOAT_TYPES}) AND {as_long} IS NOT NULL"
            f" AND {as_double} = CAST({as_long} AS DOUBLE))"
            f" OR ({t} = 'STRING' AND {as_text} RLIKE {_DIGITS} AND {as_long} IS NOT NULL),"
            f" false)")


def long_sql(v: str, t: str | None = None) -> str:
    """The bigint a valid integer value stands for; NULL when it is not one."""
    return f"CASE WHEN {integer_sql(v, t)} THEN try_variant_get({v}, '$', 'bigint') END"


def double_sql(v: str, t: str | None = None) -> str:
    return f"CASE WHEN {number_sql(v, t)} THEN try_variant_get({v}, '$', 'double') END"


def text_sql(v: str, t: str | None = None) -> str:
    return f"CASE WHEN {string_sql(v, t)} THEN try_variant_get({v}, '$', 'string') END"


def array_elements_sql(v: str, t: str | None = None) -> str:
    """The elements of a JSON array as ``array<variant>``; NULL when not an array."""
    return f"CASE WHEN {array_sql(v, t)} THEN try_variant_get({v}, '$', 'array<variant>') END"


KIND_SQL = {"int": integer_sql, "str": string_sql, "num": number_sql, "arr": array_sql}


def value_column(field_name: str) -> str:
    return f"_v_{field_name}"


def type_column(field_name: str) -> str:
    return f"_t_{field_name}"


def extract_fields(obj: str, names) -> list[Column]:
    """Columns ``_v_{name}`` (the child variant) and ``_t_{name}`` (its JSON type name).

    Selecting these first and testing the columns afterwards keeps each lookup to one
    evaluation per row, however many tests read it.
    """
    cols = []
    for n in names:
        v = field_sql(obj, n)
        cols.append(F.expr(v).alias(value_column(n)))
        cols.append(F.expr(type_sql(v)).alias(type_column(n)))
    return cols
