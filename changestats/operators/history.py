"""Reconstruct document history from the log, which retains the versions that the index overwrites."""

from __future__ import annotations

import json
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.text import fingerprint
from changestats.operators.documents import filter_with_doc_id
from changestats.operators.ordered import (
    RangePartitionedWindow,
    aggregate_as_of,
    next_non_null,
    previous_non_null,
    row_number,
)
from changestats.operators.records import ARRIVAL_ORDER, POSITION_COLUMNS
from changestats.storage import prepare_lookup, written


def _get_first_versions(records: DataFrame) -> DataFrame:
    """Return each id's ``payload`` and ``valid_from``. The payload is arbitrary for the few ids flagged ``is_rewritten``."""
    payload_hash = fingerprint("payload")
    return (
        filter_with_doc_id(records)
        .groupBy("doc_id")
        .agg(
            F.first("payload").alias("payload"),
            F.min("arrived_at").alias("valid_from"),
            (F.min(payload_hash) != F.max(payload_hash)).alias("is_rewritten"),
        )
    )


def _order_rewrites(
    records: DataFrame, first_versions: DataFrame
) -> RangePartitionedWindow:
    rewritten_ids = prepare_lookup(
        first_versions.where("is_rewritten").select("doc_id")
    )
    writes = (
        filter_with_doc_id(records)
        .select("doc_id", *ARRIVAL_ORDER, "payload")
        .join(rewritten_ids, "doc_id", "left_semi")
    )
    return RangePartitionedWindow.evenly(writes, ["doc_id"], ARRIVAL_ORDER)


def document_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each document. Writing an unchanged payload does not create a version."""
    payload_hash = fingerprint("payload")
    first_versions = written(_get_first_versions(records))
    single_version_docs = (
        first_versions.where(~F.col("is_rewritten"))
        .drop("is_rewritten")
        .withColumn("version_no", F.lit(1))
    )
    return (
        _order_rewrites(records, first_versions)
        .scan(replaced=previous_non_null(payload_hash))
        .where(~payload_hash.eqNullSafe(F.col("replaced")))
        .scan(version_no=row_number(), valid_to=next_non_null(F.col("arrived_at")))
        .rows()
        .select(
            "doc_id",
            "version_no",
            "payload",
            F.col("arrived_at").alias("valid_from"),
            "valid_to",
        )
        .unionByName(single_version_docs, allowMissingColumns=True)
    )


def documents_as_of(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the latest document version that had arrived as of each ``GET`` request."""
    reads = (
        requests.where(F.col("verb") == "GET")
        .select("request_id", "doc_id", "requested_at")
        .distinct()
    )
    versions = (
        filter_with_doc_id(records)
        .join(prepare_lookup(reads.select("doc_id").distinct()), "doc_id", "left_semi")
        .select(
            "doc_id",
            F.col("arrived_at").alias("requested_at"),
            *POSITION_COLUMNS,
            F.struct(F.col("arrived_at").alias("version_at"), "payload").alias(
                "version"
            ),
        )
    )
    # The empty string is never a document id, so it is a safe sentinel for null ids.
    responses = aggregate_as_of(
        reads.fillna({"doc_id": ""}),
        versions,
        ["doc_id"],
        "requested_at",
        POSITION_COLUMNS,
        held=previous_non_null(F.col("version")),
    )
    return responses.select(
        "request_id", F.col("held").isNotNull().alias("found"), "held.*"
    )


def document_field_changes(records: DataFrame) -> DataFrame:
    """Count the document overwrites that ``added``, ``removed`` or ``changed`` each top-level field."""
    overwrites = (
        _order_rewrites(records, _get_first_versions(records))
        .scan(replaced=previous_non_null(F.col("payload")))
        .rows()
        .where(F.col("payload") != F.col("replaced"))
        .select("doc_id", "replaced", "payload")
        # Overwrites are skewed towards the partitions of hot ids, so rebalance before diffing.
        .hint("rebalance")
    )
    return (
        overwrites.select("doc_id", F.inline(_diff_json_fields("replaced", "payload")))
        .groupBy("field_name", "change_kind")
        .agg(
            F.count("*").alias("overwrites"),
            F.count_distinct("doc_id").alias("document_count"),
        )
    )


def _diff_json_fields(old_payload_col: str, new_payload_col: str) -> Column:
    """Diff the top-level fields of two JSON objects, comparing values by deep equality.

    Uses a pandas UDF because Spark cannot compare variants, and serializing each field for a string
    comparison is several times slower.
    """

    @F.pandas_udf("array<struct<field_name: string, change_kind: string>>")
    def diff_payloads(old_payloads: pd.Series, new_payloads: pd.Series) -> pd.Series:
        def parse_number(text):
            # Wrap in a tuple, since Python would otherwise treat 1 and True as equal.
            return (Decimal(text, Context(traps=[])),)

        decoder = json.JSONDecoder(parse_int=parse_number, parse_float=parse_number)

        def diff_fields(*payloads):
            old, new = (decoder.raw_decode(payload.lstrip())[0] for payload in payloads)
            change_kinds = {name: "removed" for name in old.keys() - new.keys()}
            change_kinds |= {name: "added" for name in new.keys() - old.keys()}
            change_kinds |= {
                name: "changed"
                for name in old.keys() & new.keys()
                if old[name] != new[name]
            }
            # A field name may contain an unpaired surrogate, which cannot be encoded as UTF-8.
            return [
                {
                    "field_name": name.encode(errors="replace"),
                    "change_kind": change_kinds[name],
                }
                for name in change_kinds
            ]

        return pd.Series(map(diff_fields, old_payloads, new_payloads))

    return diff_payloads(old_payload_col, new_payload_col)
