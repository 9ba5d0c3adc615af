"""Typed access to schemaless JSON payloads that never fails on bad input.

JSON is parsed strictly, except that duplicate keys resolve to the last value and text after the first
JSON value is ignored. Types are not coerced: a field whose JSON type differs from the requested type is null.
Fields are addressed by dotted paths, and :func:`with_payload_fields` extracts any number of them in one parse::

    with_payload_fields(records, user_name=string_at("user"), size=integer_at("length.new"))
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_FAST_PARSE_COL = "_quick"
_FULL_PARSE_COL = "_whole"
_CORRUPT_RECORD_COL = "_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}

# Patterns for the text Spark may return when it reads a non-string JSON value as a string.
_CONTAINER_TEXT = r"\A[\[{]"
_NON_STRING_TEXT = r'\A([\[{]|(true|false|"-?Infinity"|-?\d+(\.\d+)?([eE][+-]?\d+)?)\z)'


class Payload:
    """Builds expressions over the ``payload`` column and tracks the schema they require.

    The fast path parses every payload with a schema of only the requested fields. It cannot distinguish 7
    from "7" or null from missing, and it flags both type mismatches and malformed JSON as corrupt. Only when
    that ambiguity matters is the payload reparsed as a variant, which is exact but several times slower.
    """

    def __init__(self) -> None:
        self.text = F.col("payload")
        self._is_misfit = F.col(_FAST_PARSE_COL)[_CORRUPT_RECORD_COL].isNotNull()
        self._expected: dict = {_CORRUPT_RECORD_COL: StringType()}

    def is_object(self) -> Column:
        """Return whether the payload is a well-formed JSON object. Never null."""
        is_variant_object = F.col(_FULL_PARSE_COL).isNotNull() & self.text.rlike(
            r"\A\s*\{"
        )
        return F.when(self._is_misfit, is_variant_object).otherwise(
            F.col(_FAST_PARSE_COL).isNotNull()
        )

    def string(self, path: str) -> Column:
        return self._of_type(path, StringType(), doubtful=_NON_STRING_TEXT)

    def boolean(self, path: str) -> Column:
        return self._of_type(path, BooleanType())

    def integer(self, path: str, between: tuple[int, int] | None = None) -> Column:
        """Return the field if it is a 64-bit JSON integer within the optional inclusive bounds, else null."""
        value = self._of_type(path, LongType())
        return value if between is None else F.when(value.between(*between), value)

    def scalar_text(self, path: str) -> Column:
        """Return a JSON string, number or boolean as text, or null for any other type."""
        variant = self.variant(path)
        fast_value = self._expect(path, StringType())
        is_scalar = ~F.schema_of_variant(variant).rlike(r"\A(OBJECT|ARRAY|VOID)")
        if fast_value is None:
            return F.when(is_scalar, variant.try_cast("string"))
        # Prefer the fast-path text: a variant normalizes 1.0 to 1 and loses precision on very large integers.
        exact_value = F.when(
            is_scalar, F.coalesce(fast_value, variant.try_cast("string"))
        )
        return F.when(
            self._is_misfit | fast_value.rlike(_CONTAINER_TEXT), exact_value
        ).otherwise(fast_value)

    def variant(self, path: str) -> Column:
        """Return the field as a variant, which is SQL null only if missing. Slow: use only in rare branches."""
        root_variant = F.when(self._is_misfit, F.col(_FULL_PARSE_COL)).otherwise(
            F.try_parse_json(self.text)
        )
        return F.try_variant_get(root_variant, f"$.{path}", "variant")

    def parse(self, rows: DataFrame) -> DataFrame:
        """Add the parsed payload columns required by the expressions built so far."""
        parsed_df = rows.withColumn(
            _FAST_PARSE_COL,
            F.from_json(
                self.text, _to_struct_type(self._expected), _STRICT_JSON_OPTIONS
            ),
        )
        return parsed_df.withColumn(
            _FULL_PARSE_COL, F.when(self._is_misfit, F.try_parse_json(self.text))
        )

    def _of_type(
        self, path: str, data_type: DataType, doubtful: str | None = None
    ) -> Column:
        variant = self.variant(path)
        fast_value = self._expect(path, data_type)
        exact_value = F.when(
            F.schema_of_variant(variant) == data_type.simpleString().upper(),
            variant.try_cast(data_type),
        )
        if fast_value is None:
            return exact_value
        is_ambiguous = (
            self._is_misfit | fast_value.rlike(doubtful)
            if doubtful
            else self._is_misfit
        )
        return F.when(is_ambiguous, exact_value).otherwise(fast_value)

    def _expect(self, path: str, data_type: DataType) -> Column | None:
        """Register the field in the fast-path schema and return its column, or None on a type conflict."""
        *parents, name = path.split(".")
        node = self._expected
        for parent in parents:
            node = node.setdefault(parent, {})
            if not isinstance(node, dict):
                return None
        return (
            F.col(f"{_FAST_PARSE_COL}.{path}")
            if node.setdefault(name, data_type) == data_type
            else None
        )


def _to_struct_type(schema_tree: dict) -> StructType:
    field_types = {
        name: _to_struct_type(node) if isinstance(node, dict) else node
        for name, node in schema_tree.items()
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


FieldExtractor = Callable[[Payload], Column]


def string_at(path: str) -> FieldExtractor:
    return lambda payload: payload.string(path)


def boolean_at(path: str) -> FieldExtractor:
    return lambda payload: payload.boolean(path)


def integer_at(path: str) -> FieldExtractor:
    return lambda payload: payload.integer(path)


def with_payload_fields(rows: DataFrame, **extractors: FieldExtractor) -> DataFrame:
    """Add one column per extractor, parsed from the ``payload`` column. ``rows`` may be a streaming DataFrame."""
    payload = Payload()
    fields_struct = F.struct(
        *(extractor(payload).alias(name) for name, extractor in extractors.items())
    )
    passthrough_cols = [name for name in rows.columns if name not in extractors]
    extracted_df = payload.parse(rows).select(
        *passthrough_cols, fields_struct.alias("_fields")
    )
    # Predicate pushdown copies a projected expression into each filter that uses it, which would parse the
    # payload repeatedly. Spark never pushes a filter below the generator it depends on, so inline prevents this.
    return extracted_df.select(*passthrough_cols, F.inline(F.array("_fields")))
