"""Profile the fields, types and type conflicts of the schemaless feed.

Records are first grouped by ``shape``, the schema that Spark infers for the whole payload. A feed has far
fewer distinct schemas than records, and only those schemas are parsed into fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.json_fields import with_payload_fields
from changestats.operators.records import ARRIVAL_ORDER, POSITION_COLUMNS
from changestats.storage import prepare_lookup, checkpoint_dataframe, written

# Matches an optionally named type or a closing bracket in a schema such as OBJECT<id: BIGINT, `a b`: ARRAY<STRING>>.
_SCHEMA_TOKEN_PATTERN = re.compile(
    r"(?:(?:`(?P<quoted>(?:[^`]|``)*)`|(?P<plain>\w+)): )?(?P<kind>[A-Z]+)(?P<opens><?)|>"
)
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _with_payload_schema(records: DataFrame) -> DataFrame:
    with_schema = with_payload_fields(
        records,
        shape=lambda payload: F.schema_of_variant(F.try_parse_json(payload.text)),
    )
    return with_schema.where(F.col("shape").startswith("OBJECT"))


def _extract_schema_fields(schema_col: str) -> Column:
    """Return the path (``names``) and ``json_type`` of each field at any depth. Arrays are not traversed."""

    @F.udf("array<struct<names: array<string>, json_type: string>>", useArrow=True)
    def parse_fields(schema_text):
        fields = []
        path_stack = [[]]
        for token in _SCHEMA_TOKEN_PATTERN.finditer(schema_text, len("OBJECT<")):
            if token[0] == ">":
                path_stack.pop()
                continue
            path = None
            if path_stack[-1] is not None:
                path = [
                    *path_stack[-1],
                    token["plain"] or token["quoted"].replace("``", "`"),
                ]
                fields.append((path, _JSON_TYPES.get(token["kind"], "number")))
            if token["opens"]:
                path_stack.append(path if token["kind"] == "OBJECT" else None)
        return fields

    return parse_fields(schema_col)


def payload_field_profile(records: DataFrame) -> DataFrame:
    """Return the record count and the first and last record timestamps per dotted field path and JSON type."""
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    schema_stats = (
        _with_payload_schema(records)
        .select(*POSITION_COLUMNS, "record_ts", "shape")
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )
    # Deduplicate paths: a field name may contain a dot, so one record can produce the same path twice.
    paths = F.array_distinct(
        F.transform(
            "fields",
            lambda field: F.struct(
                F.array_join(field["names"], ".").alias("field_path"),
                field["json_type"].alias("json_type"),
            ),
        )
    )
    return (
        schema_stats.withColumn("fields", _extract_schema_fields("shape"))
        .select(F.inline(paths), "record_count", "first_seen", "last_seen")
        .groupBy("field_path", "json_type")
        .agg(F.sum("record_count").alias("record_count"), *time_range_aggs)
    )


def mapping_conflicts(records: DataFrame) -> DataFrame:
    """Find each record's top-level fields whose type differs from the first type seen for that field.

    An index with dynamic mapping fixes a field's type on first occurrence and may reject these records.
    """
    with_schema = written(_with_payload_schema(records).select(*ARRIVAL_ORDER, "shape"))
    fields = checkpoint_dataframe(
        with_schema.groupBy("shape")
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first_arrival"))
        .select("shape", "first_arrival", F.inline(_extract_schema_fields("shape")))
        .where((F.size("names") == 1) & (F.col("json_type") != "null"))
        .select(
            "shape",
            "first_arrival",
            F.col("names")[0].alias("field_name"),
            F.col("json_type").alias("found_type"),
        )
    )
    mapping = fields.groupBy("field_name").agg(
        F.min_by("found_type", "first_arrival").alias("mapped_type")
    )
    conflicts = fields.join(prepare_lookup(mapping), "field_name").where(
        F.col("found_type") != F.col("mapped_type")
    )
    return (
        with_schema.join(prepare_lookup(conflicts), "shape")
        .select(*POSITION_COLUMNS, "field_name", "mapped_type", "found_type")
        .distinct()
    )
