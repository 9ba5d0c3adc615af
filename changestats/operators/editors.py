"""Editor activity metrics and co-editing groups derived from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.changes import size_change
from changestats.functions.json_fields import boolean_at, string_at, with_payload_fields
from changestats.operators.documents import get_latest_changes
from changestats.operators.graphs import connected_components
from changestats.storage import prepare_lookup, written


def editor_activity(records: DataFrame) -> DataFrame:
    """Aggregate each editor's activity across all websites, using only the latest version of each change."""
    changes = get_latest_changes(
        records,
        "record_ts",
        user_name=string_at("user"),
        server_name=string_at("server_name"),
        is_bot=boolean_at("bot"),
        size_change=size_change,
    )
    return (
        changes.dropna(subset="user_name")
        .groupBy("user_name")
        .agg(
            F.count("*").alias("change_count"),
            F.count_if("is_bot").alias("bot_changes"),
            F.count_distinct("server_name").alias("website_count"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
            F.sum("size_change").alias("net_bytes"),
        )
    )


def editor_groups(records: DataFrame) -> DataFrame:
    """Group unflagged editors into connected components, linking those who edited the same page."""
    page_key = ["server_name", "title"]
    page_editors = written(
        with_payload_fields(
            records,
            server_name=string_at("server_name"),
            title=string_at("title"),
            node=string_at("user"),
            is_bot=boolean_at("bot"),
        )
        .where(~F.col("is_bot"))
        .select(*page_key, "node")
        .dropna()
        .distinct()
    )
    # Linking a page's editors to a single hub editor gives the same components as linking every pair.
    hubs = page_editors.groupBy(*page_key).agg(F.min("node").alias("neighbour"))
    members = written(
        connected_components(
            page_editors.select("node").distinct(),
            page_editors.join(prepare_lookup(hubs), page_key),
        )
    )
    group_sizes = members.groupBy("leader").agg(F.count("*").alias("group_size"))
    return members.join(prepare_lookup(group_sizes), "leader").select(
        F.col("node").alias("user_name"),
        F.col("leader").alias("group_leader"),
        "group_size",
    )
