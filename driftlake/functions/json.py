"""Column functions for JSON event payloads.

Payloads are parsed once into ``map<string, variant>``: top-level field names
stay exact (case-sensitive) and every value keeps its JSON type and nesting.
All functions are built from Spark SQL expressions and run inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN outside string literals; the captured prefix keeps strings intact
# so that "NaN" inside text is not touched.
BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'

# Sentinel text a bare NaN becomes when NaN positions must be found.
NAN_MARK = "~bare-NaN~"

# A number outside string literals, and the sign that text made of a number starts with.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
NUMBER_MARK = "#"

# JSON type by the first three letters of a variant's SQL type; types that JSON lacks are written as strings.
JSON_KINDS = {
    "OBJ": "object", "ARR": "array", "STR": "string", "BOO": "boolean", "VOI": "null",
    "BIG": "number", "DEC": "number", "DOU": "number", "FLO": "number",
    "DAT": "string", "TIM": "string", "BIN": "string", "UUI": "string",
}


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strict_object(text_sql: str, var: str) -> str:
    # try_parse_json ignores text after the first value, so the candidate is put
    # into an array before a last element: only a lone object gives two elements,
    # and text that closes the bracket itself gives fewer. The parsed array is
    # bound once through a one-element transform.
    arr = f"try_cast(try_parse_json(concat('[', {text_sql}, ',0]')) as array<variant>)"
    pick = f"case when size({var}) = 2 then try_cast(element_at({var}, 1) as map<string, variant>) end"
    return f"element_at(transform(array({arr}), {var} -> {pick}), 1)"


def object_sql(text_sql: str, nan: str = "null", var: str = "_a") -> str:
    """SQL for: the JSON object in ``text_sql`` as a map, else NULL.

    A bare NaN is read as ``nan`` (JSON null by default); the rewrite is only
    tried when the text does not parse as it is. ``var`` names the lambda
    variable, which must not clash with an enclosing one.
    """
    fixed = f"regexp_replace({text_sql}, {_sql_str(BARE_NAN)}, {_sql_str('$1' + nan)})"
    return f"coalesce({_strict_object(text_sql, var)}, {_strict_object(fixed, var)})"


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or
    null; SQL NULL when ``v`` is NULL."""
    kinds = F.create_map(*[F.lit(text) for pair in JSON_KINDS.items() for text in pair])
    return F.try_element_at(kinds, F.substring(F.schema_of_variant(v), 1, 3))


def field(fields: Column, name: str) -> Column:
    """Value of top-level field ``name`` (exact name), NULL when absent."""
    return F.try_element_at(fields, F.lit(name))


def number_text(text: str, name: str) -> Column:
    """The number in top-level field ``name`` of a JSON object, spelled as in the object's text.

    Parsed numbers lose their spelling, so column ``text`` is parsed again with its numbers in quotes.
    """
    quoted = f"""regexp_replace(`{text}`, {_sql_str(BARE_NUMBER)}, '$1"{NUMBER_MARK}$2"')"""
    found = F.try_variant_get(field(F.expr(object_sql(quoted, var="_q")), name), "$", "string")
    return F.substring(found, len(NUMBER_MARK) + 1, 2 ** 31 - 1)


def sorted_names(fields: Column) -> Column:
    """Top-level field names sorted by code point."""
    return F.sort_array(F.map_keys(fields))


def names_text(names: Column) -> Column:
    return F.array_join(names, ",")


def fingerprint(names_text_col: Column) -> Column:
    """Lower-case hex MD5 of the comma-joined sorted field names."""
    return F.md5(F.encode(names_text_col, "UTF-8"))
