"""Page edit, revision and move statistics. A title is unique only within its website."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.functions.json_fields import integer_at, string_at, with_payload_fields
from changestats.operators.documents import get_latest_changes
from changestats.operators.graphs import find_roots
from changestats.operators.ordered import aggregate_as_of, next_non_null
from changestats.operators.ranking import top_per_group
from changestats.storage import prepare_lookup, written


def top_pages(records: DataFrame, limit: int = 5) -> DataFrame:
    """Return each website's most edited pages, counting only the latest version of each change."""
    changes = get_latest_changes(
        records,
        server_name=string_at("server_name"),
        title=string_at("title"),
        user_name=string_at("user"),
        change_type=string_at("type"),
    )
    page_stats = (
        changes.where(F.col("change_type").isin("edit", "new"))
        .dropna(subset=["server_name", "title"])
        .groupBy("server_name", "title")
        .agg(
            F.count("*").alias("edits"), F.count_distinct("user_name").alias("editors")
        )
    )
    ranked = top_per_group(
        page_stats,
        ["server_name"],
        [F.desc("edits"), F.asc("title")],
        limit,
        "page_rank",
    )
    return ranked.select("server_name", "page_rank", "title", "edits", "editors")


def revision_chains(records: DataFrame) -> DataFrame:
    """Return each revision with its oldest ancestor reachable through an unbroken chain in the log."""
    old_revision = F.col("old_revision")
    revisions = written(
        with_payload_fields(
            records,
            server_name=string_at("server_name"),
            revision_id=integer_at("revision.new"),
            old_revision=integer_at("revision.old"),
        )
        .dropna(subset=["server_name", "revision_id"])
        .groupBy("server_name", "revision_id")
        .agg(
            F.min(F.when(old_revision < F.col("revision_id"), old_revision)).alias(
                "old_revision"
            )
        )
    )
    node = F.struct("server_name", "revision_id")
    parents = revisions.select(
        "server_name", F.col("revision_id").alias("old_revision"), node.alias("parent")
    )
    with_roots = find_roots(
        revisions.join(parents, ["server_name", "old_revision"], "left").select(
            node.alias("node"), "parent"
        )
    )
    chain_sizes = with_roots.groupBy("root").agg(F.count("*").alias("chain_size"))
    return with_roots.join(prepare_lookup(chain_sizes), "root").select(
        "node.*",
        F.col("root.revision_id").alias("root_revision"),
        "depth",
        "chain_size",
    )


def page_move_targets(records: DataFrame) -> DataFrame:
    """Return each page move with the page's final title after following all strictly later moves."""
    move_cols = ["server_name", "moved_at", "from_title", "to_title"]
    moves = written(
        with_payload_fields(
            records,
            log_type=string_at("log_type"),
            server_name=string_at("server_name"),
            from_title=string_at("title"),
            to_title=string_at("log_params.target"),
            moved_at=integer_at("timestamp"),
        )
        .where(F.col("log_type") == "move")
        .select(*move_cols)
        .dropna()
        .distinct()
    )
    moves_by_target = moves.select(
        "server_name",
        F.col("to_title").alias("title"),
        "moved_at",
        F.struct(*move_cols).alias("node"),
    )
    moves_by_source = moves.select(
        "server_name",
        F.col("from_title").alias("title"),
        "moved_at",
        "to_title",
        F.struct(*move_cols).alias("departure"),
    )
    with_next_move = aggregate_as_of(
        moves_by_target,
        moves_by_source,
        ["server_name", "title"],
        "moved_at",
        ["to_title"],
        strictly=True,
        parent=next_non_null(F.col("departure")),
    )
    return find_roots(with_next_move.select("node", "parent")).select(
        "node.server_name",
        "node.from_title",
        "node.to_title",
        "node.moved_at",
        F.col("root.to_title").alias("final_title"),
        (F.col("depth") + 1).alias("hops"),
    )
