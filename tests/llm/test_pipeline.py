"""Tests for per-stage filtering, retention of clean documents, and physical query plans."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changestats.llm import queries, tables
from changestats.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_dataframe, collect_rows

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 60)
TEXTS = {
    **EDGE_CASE_TEXTS,
    # Add symbol noise to every fourth text to make it low quality.
    **{
        doc_id: generate_text(doc_id, 80).replace(
            " ", "$$$ " if doc_id % 4 == 0 else " "
        )
        for doc_id in range(60)
    },
    100: f"{generate_text(100, 50)}\n{PASSAGE}",
    101: f"{PASSAGE}\n{generate_text(101, 50)}",
    102: generate_text(1, 80),
    103: replace_random_words(generate_text(2, 80), 0, 1),
    104: f"{generate_text(104, 50)} {replace_random_words(ITEM, 0, 2)}",
}
ROWS = [
    (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
    for doc_id, text in TEXTS.items()
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows_by_table = {
        "documents": ROWS,
        "labels": [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(40)],
        "benchmark": [(1, ITEM)],
    }
    for table_name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, tables.SCHEMAS[table_name]),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    edge_case_rows = [ROWS[10], (None, generate_text(600, 40), None, None, None)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, ROWS + edge_case_rows, tables.SCHEMAS["documents"]),
        "row",
        "kept",
        "size",
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(tables.stored(stage(spark, stage_dfs[-1], corpus_dir)))

    ids_by_stage = [set(collect_by_id(df, "source")) for df in stage_dfs]
    assert [before - after for before, after in pairwise(ids_by_stage[:-1])] == [
        {*range(0, 60, 4), *(doc_id for doc_id in EDGE_CASE_TEXTS if doc_id < 0)},
        {102},
        {103},
        {104},
    ]
    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
    assert collect_by_id(stage_dfs[-2], "text", "n_chars")[101] == (
        generate_text(101, 50),
        len(generate_text(101, 50)),
    )
    assert (
        ids_by_stage[-1] < ids_by_stage[-2]
        and stage_dfs[-1].where(F.length("text") != F.col("n_chars")).isEmpty()
    )


def test_keeps_boilerplate_line_only_in_first_document(spark, corpus_dir):
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)}\nShare this page", None, "a", None)
        for doc_id in range(5)
    ]
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark, make_dataframe(spark, rows, tables.SCHEMAS["documents"]), corpus_dir
    )
    assert collect_by_id(deduplicated_df, "text") == {
        0: rows[0][1],
        **{doc_id: generate_text(doc_id, 20) for doc_id in range(1, 5)},
    }


@pytest.mark.parametrize("outer_words", [11, 3])
def test_drops_contaminated_document_after_dedup_removes_middle_line(
    spark, tmp_path, outer_words
):
    item = f"{generate_text(700, outer_words)}\n{PASSAGE}\n{generate_text(701, outer_words)}"
    texts = [
        (doc_id, f"{generate_text(doc_id, 60)} {item} {generate_text(doc_id + 10, 60)}")
        for doc_id in (1, 2)
    ] + [(3, generate_text(3, 60))]
    for table_name, rows in {
        "documents": [(*row, None, "a", None) for row in texts],
        "benchmark": [(1, item)],
    }.items():
        pq.write_table(
            make_arrow_table(rows, tables.SCHEMAS[table_name]),
            tmp_path / f"{table_name}.parquet",
        )
    data_dir = str(tmp_path)
    docs_df = corpus_pipeline.deduplicate_lines(
        spark, tables.read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert PASSAGE not in collect_by_id(docs_df, "text")[2]

    same_id_df = make_dataframe(
        spark, [(2, generate_text(4, 60), None, "b", None)], tables.SCHEMAS["documents"]
    )
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, docs_df.unionByName(same_id_df), data_dir
    )
    assert collect_rows(decontaminated_df, "doc_id", "source") == [(2, "b"), (3, "a")]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, corpus_dir, stage):
    assert (
        collect_rows(
            stage(
                spark,
                make_dataframe(spark, [], tables.SCHEMAS["documents"]),
                corpus_dir,
            )
        )
        == []
    )


def test_end_to_end_run_retains_most_sample_documents(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "taken",
        "shard",
        "position",
    ]
    assert 500 < mixed_df.select("doc_id").distinct().count() < 900


def test_cli_writes_report(spark, corpus_dir, tmp_path):
    main(["contamination", "--input", corpus_dir, "--output", str(tmp_path / "report")])
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report")).where("contaminated"), "doc_id"
    ) == [(104,)]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [queries.source_mix_report, queries.repeated_line_report, queries.license_report],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, corpus_dir, monkeypatch, query
):
    plans, original_write = [], tables.written
    monkeypatch.setattr(
        tables,
        "written",
        lambda df: plans.append(get_executed_plan(df)) or original_write(df),
    )
    plans.append(get_executed_plan(query(spark, corpus_dir)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_conversations_are_shuffled_once(spark, sample_dir):
    assert (
        get_executed_plan(queries.formatted_conversations(spark, sample_dir)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_report,
        queries.toxicity_report,
        queries.contamination_report,
        queries.license_report,
    ],
)
def test_scoring_uses_single_scan_without_shuffle(spark, corpus_dir, query):
    result_df = query(spark, corpus_dir)
    plan = get_executed_plan(result_df.where(F.col(result_df.columns[-1]).isNotNull()))
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == 1
        and plan.count("EvalPython") <= 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
