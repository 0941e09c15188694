"""Column helpers for JSON request bodies.

Bodies are parsed to VARIANT, which keeps the JSON type of every value and
tells an absent key (SQL NULL) from an explicit JSON null (type VOID). That is
what validation needs: the number 5 and the string "5" must stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parse(body: Column | str) -> Column:
    """Parse text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(body if isinstance(body, Column) else F.col(body))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (NULL-safe: False for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """Sub-variant at a JSON path; SQL NULL when the key is absent."""
    return F.variant_get(v, path, "variant")


def jtype(v: Column, path: str) -> Column:
    """JSON type name at path: STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID (null),
    BOOLEAN, ARRAY<..>, OBJECT<..>; SQL NULL when absent."""
    return F.schema_of_variant(field(v, path))


def present(v: Column, path: str) -> Column:
    return field(v, path).isNotNull()


def is_null_value(v: Column, path: str) -> Column:
    return F.coalesce(jtype(v, path) == F.lit("VOID"), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(jtype(v, path) == F.lit("STRING"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    return F.coalesce(jtype(v, path).rlike(_NUMBER_TYPES), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(jtype(v, path).startswith("ARRAY"), F.lit(False))


def string(v: Column, path: str) -> Column:
    """The value as text when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def number(v: Column, path: str, dtype: str = "double") -> Column:
    """The value as a number when it is a JSON number, else NULL."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, dtype))


def nonempty_string(v: Column, path: str, trim: str = "spaces") -> Column:
    """True when the value is a JSON string that is non-empty after trimming "spaces", "whitespace" or "none"."""
    s = string(v, path)
    trimmed = s if trim == "none" else F.trim(s) if trim == "spaces" else F.regexp_replace(s, r"^\s+|\s+$", "")
    return F.coalesce(F.length(trimmed) > 0, F.lit(False))


def string_array(v: Column, path: str) -> Column:
    """The value as array<string> when it is a JSON array, else NULL. Non-string
    elements are rendered as their JSON text."""
    return F.when(is_array(v, path), F.try_variant_get(v, path, "array<string>"))


def comma_list(text: Column, trim: bool = True) -> Column:
    """Split a comma-separated string; optionally trim each part; drop empty parts."""
    parts = F.split(text, ",")
    if trim:
        parts = F.transform(parts, lambda x: F.trim(x))
    return F.filter(parts, lambda x: F.length(x) > 0)
