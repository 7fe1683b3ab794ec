"""Strict JSON parsing and extraction using Spark's variant type.

Parse a document once with ``parse_json_document``. The accessors then take a path such as
``$.features[0].properties.name`` and return null unless the value has the expected JSON type,
so a type mismatch in one field does not affect the others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    is_variant_null,
    lit,
    md5,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyline.functions.values import ColumnOrName, all_of, as_column

JsonScalar = str | bool | int | float | None


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse text as a variant, returning null unless it is exactly one standard JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect it, wrap
    the text in an array with its own digest as a sentinel. The text cannot contain that digest,
    so the second element matches it only if there is no trailing content.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    validated = transform(
        array(try_parse_json(wrapped)),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == digest, json_value(pair, "$[0]")
        ),
    )
    return validated[0]


def json_path(*keys: str) -> str:
    """Build a JSON path from nested keys, quoting them to allow special characters."""
    return "$" + "".join(f'["{key}"]' if "'" in key else f"['{key}']" for key in keys)


def json_value(document: ColumnOrName, path: str) -> Column:
    """Extract the variant at ``path``. JSON null is preserved; a missing key returns SQL null."""
    return try_variant_get(document, path, "variant")


def json_field(document: ColumnOrName, path: str) -> Column:
    """Extract the string at ``path``."""
    return _get_typed_value(document, path, "STRING", "string")


def json_integer(document: ColumnOrName, path: str) -> Column:
    """Extract the number at ``path`` if it is an integer literal that fits in 32 bits."""
    return _get_typed_value(document, path, "BIGINT", "int")


def json_number(document: ColumnOrName, path: str) -> Column:
    """Extract the number at ``path`` as a double."""
    return _get_typed_value(document, path, "BIGINT|DECIMAL|DOUBLE", "double")


def json_boolean(document: ColumnOrName, path: str) -> Column:
    """Extract the boolean at ``path``."""
    return _get_typed_value(document, path, "BOOLEAN", "boolean")


def json_elements(document: ColumnOrName, path: str) -> Column:
    """Extract the array at ``path`` as an array of variants."""
    return try_variant_get(document, path, "array<variant>")


def json_has_key(document: ColumnOrName, path: str, key: str) -> Column:
    """Check whether the object at ``path`` contains ``key``, even if its value is null."""
    return json_value(json_value(document, path), json_path(key)).isNotNull()


def json_contains(
    document: ColumnOrName,
    path: str,
    expected: Mapping[str, JsonScalar],
    within: str = "$",
) -> Column:
    """Check whether any single element of the array at ``path`` matches all ``expected`` fields.

    ``within`` is the path from each element to the object to compare. Never returns null.
    """

    def matches(element: Column) -> Column:
        obj = json_value(element, within)
        return all_of(
            _json_equals(obj, json_path(key), value) for key, value in expected.items()
        )

    return coalesce(exists(json_elements(document, path), matches), lit(False))


def json_encode(value: ColumnOrName) -> Column:
    """Serialize a value to JSON, encoding SQL null as the literal ``null``."""
    return coalesce(to_json(as_column(value).cast("variant")), lit("null"))


def _get_typed_value(
    document: ColumnOrName, path: str, json_types: str, spark_type: str
) -> Column:
    type_matches = schema_of_variant(json_value(document, path)).rlike(
        f"^(?:{json_types})"
    )
    return when(type_matches, try_variant_get(document, path, spark_type))


def _json_equals(document: Column, path: str, value: JsonScalar) -> Column:
    if value is None:
        return is_variant_null(json_value(document, path))
    accessor = {str: json_field, bool: json_boolean}.get(type(value), json_number)
    return accessor(document, path) == value
