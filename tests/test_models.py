"""Evaluate the models on held-out data."""

from __future__ import annotations

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from changestats.jobs.training import train_bot_classifier
from changestats.operators import bot_detection, website_models
from changestats.plans import editors, trends
from changestats.sources.tables import read_table
from tests.support import (
    timestamp_at,
    make_change_payload,
    make_dataframe,
    record,
    collect_rows,
    sql_rows,
)


def area_under_roc(labelled_scores) -> float:
    negatives = sorted(
        score for is_positive, score in labelled_scores if not is_positive
    )
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for is_positive, s in labelled_scores
        if is_positive
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


def test_classifier_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    records = read_table(spark, sample_dir, "change_records")
    rows = collect_rows(train_bot_classifier(records, str(tmp_path)))
    auc = area_under_roc(
        [(is_bot, score) for *_, split, is_bot, score in rows if split == "test"]
    )
    assert auc >= 0.85

    (report,) = (tmp_path / "quality").glob("*.json")
    assert json.loads(report.read_text())["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        collect_rows(
            bot_detection.with_bot_score(
                bot_detection.build_labelled_changes(records), model
            ).drop("traits")
        )
        == rows
    )


def test_classifier_scores_every_parseable_record_in_correct_split(spark, awkward_dir):
    rows = collect_rows(editors.bot_classifier(spark, awkward_dir))
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert [row[:-1] for row in rows] == sql_rows(
        awkward_dir,
        """SELECT DISTINCT topic, partition_id, record_offset,
            CASE WHEN is_bot IS NULL THEN 'unlabelled'
                 WHEN arrived_at + INTERVAL 2 HOUR > (SELECT max(arrived_at) FROM changes) THEN 'test' ELSE 'train' END,
            is_bot
        FROM changes WHERE is_object""",
    )


def test_classifier_returns_neutral_score_when_training_data_lacks_a_class(
    spark, tmp_path
):
    records = [
        record(0, make_change_payload(bot=False)),
        record(1, make_change_payload(bot=True)),
        record(7200, make_change_payload()),
    ]
    scored = train_bot_classifier(make_dataframe(spark, records), str(tmp_path))
    assert collect_rows(scored, "data_split", "bot_score") == [
        ("test", 0.5),
        ("train", 0.5),
        ("unlabelled", 0.5),
    ]


def test_features_exclude_bot_flag_and_user_name(spark):
    records = [
        record(0, make_change_payload(bot=True, user="A", comment="x")),
        record(1, make_change_payload(bot=False, user="B", comment="x")),
    ]
    first, second = collect_rows(
        bot_detection.build_labelled_changes(make_dataframe(spark, records)), "traits"
    )
    assert first == second


def test_known_bots_rank_high_when_bot_flag_is_masked(spark, sample_dir):
    bot_labels_sql = "SELECT user_name, avg((label = 'bot')::INT) >= 0.5 FROM latest_changes GROUP BY 1"
    is_bot = dict(sql_rows(sample_dir, bot_labels_sql))
    records = read_table(spark, sample_dir, "change_records")
    masked_records = records.withColumn(
        "payload", F.replace("payload", F.lit('"bot"'), F.lit('"hidden"'))
    )
    rows = collect_rows(
        bot_detection.score_unflagged_bots(masked_records),
        "score_rank",
        "user_name",
        "bot_score",
    )
    assert [rank for rank, _, _ in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
    assert area_under_roc([(is_bot[name], score) for _, name, score in rows]) >= 0.9


def test_only_unflagged_editors_are_scored(spark, data_dir):
    rows = collect_rows(
        editors.unflagged_bot_scores(spark, data_dir),
        "user_name",
        "change_count",
        "bot_score",
    )
    assert all(0 <= score <= 1 for _, _, score in rows)
    assert [row[:2] for row in rows] == sql_rows(
        data_dir,
        """SELECT user_name, count(*) FROM latest_changes
        WHERE user_name IS NOT NULL GROUP BY 1 HAVING avg((label = 'bot')::INT) < 0.5""",
    )


def test_forecast_outperforms_per_website_mean_baseline(spark, sample_dir):
    counts = sql_rows(
        sample_dir,
        "SELECT server_name, minute, count(*) FROM changes WHERE server_name IS NOT NULL GROUP BY ALL",
    )
    minutes = [minute for _, minute, _ in counts]
    test_minutes = [
        max(minutes) - timedelta(minutes=minutes_ago)
        for minutes_ago in reversed(range(60))
    ]
    training_minutes = (test_minutes[0] - min(minutes)) / timedelta(minutes=1)
    actual, means = Counter(), Counter()
    for site, minute, count in counts:
        actual[site, minute] = count
        if minute < test_minutes[0]:
            means[site] += count / training_minutes

    rows = collect_rows(trends.website_rate_forecast(spark, sample_dir))
    expected = [
        (site, minute, actual[site, minute])
        for site in means
        for minute in test_minutes
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    squared_error = sum((count - forecast) ** 2 for _, _, count, forecast in rows)
    assert squared_error < sum((count - means[site]) ** 2 for site, _, count, _ in rows)


def test_forecast_is_fitted_on_every_training_minute_of_a_long_history(
    spark, monkeypatch
):
    regression_cls = website_models.LinearRegression
    training_dfs = []
    original_fit = regression_cls.fit
    monkeypatch.setattr(
        regression_cls,
        "fit",
        lambda self, df: training_dfs.append(df) or original_fit(self, df),
    )
    minutes = [3, 700, 1439, 1441, 2870, 9 * 1440 + 5, 9 * 1440 + 30]
    website_models.website_rate_forecast(
        make_dataframe(
            spark,
            [record(m, make_change_payload(server_name="a"), m * 60) for m in minutes],
        )
    )

    rows = collect_rows(training_dfs[0], "minute", "minutes", "label", "label_1")
    assert sum(weight for _, weight, _, _ in rows) == minutes[-1] - 59 - minutes[0]
    midnight = timestamp_at(0).timestamp() // 60
    labels, lagged_labels = (
        {row[0] - midnight: row[column] for row in rows if row[1] == 1}
        for column in (2, 3)
    )
    assert lagged_labels[1440] == labels[1439] > 0


def test_forecast_does_not_leak_future_data(spark):
    rng = random.Random(4)
    event_times = [*(rng.randrange(150 * 60) for _ in range(400)), 150 * 60]
    baseline = [
        record(offset, make_change_payload(server_name=rng.choice("ab")), event_time)
        for offset, event_time in enumerate(event_times)
    ]
    burst = [
        record(1000 + n, make_change_payload(server_name="a"), sent=120 * 60)
        for n in range(50)
    ]

    def get_forecasts_up_to_burst(records):
        forecasts = website_models.website_rate_forecast(make_dataframe(spark, records))
        rows = collect_rows(forecasts, "server_name", "window_start", "forecast")
        return [
            forecast for _, minute, forecast in rows if minute <= timestamp_at(120 * 60)
        ]

    assert get_forecasts_up_to_burst(baseline + burst) == pytest.approx(
        get_forecasts_up_to_burst(baseline)
    )


@pytest.mark.parametrize(
    "minutes, forecast_count",
    [([], 0), ([0, 59], 0), ([0, 60], 60), ([0, 0, 61], 60), (range(90), 60)],
)
def test_forecast_handles_little_or_no_training_data(spark, minutes, forecast_count):
    records = [
        record(offset, make_change_payload(server_name="a"), minute * 60)
        for offset, minute in enumerate(minutes)
    ]
    forecasts = collect_rows(
        website_models.website_rate_forecast(make_dataframe(spark, records)), "forecast"
    )
    assert len(forecasts) == forecast_count
    assert all(0 <= forecast < math.inf for (forecast,) in forecasts)


def test_every_website_is_assigned_to_nearest_centroid(spark, data_dir):
    rows = collect_rows(trends.website_clusters(spark, data_dir))
    assert [row[:4] for row in rows] == sql_rows(
        data_dir,
        """SELECT server_name, count(*) FILTER (is_bot) / count(*),
            count(*) FILTER (change_type = 'categorize') / count(*), count(*) FILTER (change_type = 'log') / count(*)
        FROM changes WHERE server_name IS NOT NULL GROUP BY 1""",
    )
    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assert centroids.keys() <= set(range(5))
    within_cluster_sse = 0.0
    for point, cluster in zip(points, clusters):
        assigned_distance = math.dist(point, centroids[cluster])
        assert (
            assigned_distance
            <= min(math.dist(point, centroid) for centroid in centroids.values()) + 1e-6
        )
        within_cluster_sse += assigned_distance**2
    assert (
        within_cluster_sse
        <= sum(math.dist(point, points.mean(axis=0)) ** 2 for point in points) / 2
    )


def test_websites_with_identical_features_share_a_cluster_on_small_input(spark):
    records = [
        record(n, make_change_payload(server_name=site, bot=site == "c"))
        for n, site in enumerate("abc")
    ]
    clusters = dict(
        collect_rows(
            website_models.website_clusters(make_dataframe(spark, records)),
            "server_name",
            "cluster_id",
        )
    )
    assert clusters["a"] == clusters["b"] != clusters["c"]
