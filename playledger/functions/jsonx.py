"""JSON helpers over Spark's built-in JSON and VARIANT functions.

Landed documents are parsed in the JVM.  Whole response bodies are split with
``from_json`` into element texts (key order kept); single elements are parsed
into VARIANT values where a field can have more than one JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON integers, as reported by schema_of_variant.
_INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def vget(variant: Column | str, path: str, type_name: str = "variant") -> Column:
    """The value at ``path`` cast to ``type_name``.

    SQL NULL when the path is absent or the cast fails.  With the default
    type a VARIANT is returned, so a JSON null is a non-NULL variant holding
    null while an absent field is SQL NULL.
    """
    return F.try_variant_get(_c(variant), path, type_name)


def json_type(variant: Column) -> Column:
    """The variant's type name (``OBJECT<…>``, ``STRING``, ``BIGINT``, ``VOID``…)."""
    return F.schema_of_variant(variant)


def is_json_null(variant: Column) -> Column:
    """True for a present JSON null, false for other values, NULL when absent."""
    return F.schema_of_variant(variant) == F.lit("VOID")


def is_json_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")


def is_json_integer(variant: Column) -> Column:
    return F.schema_of_variant(variant).rlike(_INTEGER_TYPES)


def is_json_boolean(variant: Column) -> Column:
    return F.schema_of_variant(variant) == F.lit("BOOLEAN")


def text_or_hash_text(variant: Column) -> Column:
    """A field written either as a string or as ``{"#text": string}``.

    Returns the string, the object's ``#text``, or NULL (absent, JSON null,
    other shapes).
    """
    kind = F.schema_of_variant(variant)
    return (
        F.when(kind == F.lit("STRING"), F.try_variant_get(variant, "$", "string"))
        .when(kind.startswith("OBJECT"), F.try_variant_get(variant, '$["#text"]', "string"))
    )


def object_or_array(text: Column) -> Column:
    """Element texts of a JSON array, or a one-element array for a lone object.

    ``text`` is a compact JSON text as produced by ``from_json`` into a string
    field; anything else (NULL, scalars) gives NULL.
    """
    return (
        F.when(text.startswith("["), F.from_json(text, "array<string>"))
        .when(text.startswith("{"), F.array(text))
    )
