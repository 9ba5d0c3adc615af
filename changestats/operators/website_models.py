"""Event rate forecasting and clustering for websites. Duplicate and late rows are included."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestats.functions.json_fields import boolean_at, string_at, with_payload_fields
from changestats.functions.windows import DAY, MINUTE
from changestats.storage import prepare_lookup, written

# Lengths of the trailing windows for the forecast's moving-average features.
LOOKBACK_MINUTES = (1, 3, 10, 60)
MINUTES_PER_DAY = DAY // MINUTE


def website_rate_forecast(records: DataFrame, test_minutes: int = 60) -> DataFrame:
    """Return each website's ``actual_count`` and one-minute-ahead ``forecast`` for the last ``test_minutes``.

    The forecast is the website's mean training rate plus a linear correction, based on how far the recent
    rates of the website and of the whole feed deviate from their means. The model is fitted on every
    training minute, and its moving averages use only preceding minutes.
    """
    counts = written(
        with_payload_fields(records, server_name=string_at("server_name"))
        .dropna(subset="server_name")
        .groupBy(
            "server_name", F.floor(F.unix_seconds("record_ts") / MINUTE).alias("minute")
        )
        .agg(F.count("*").alias("actual_count"))
    )
    first_minute, last_minute = counts.select(
        F.zeroifnull(F.min("minute")), F.zeroifnull(F.max("minute"))
    ).first()
    test_start = last_minute - test_minutes + 1
    features = _build_forecast_features(counts, first_minute, test_start, last_minute)

    correction = F.lit(0.0)
    if first_minute < test_start:
        training = features.where(F.col("minute") < test_start)
        regression = LinearRegression(
            regParam=0.01, fitIntercept=False, solver="normal", weightCol="minutes"
        )
        if not training.where(F.col("label") != 0).isEmpty():
            features = regression.fit(training).transform(features)
            correction = F.col("prediction")
    return features.where(F.col("minute") >= test_start).select(
        "server_name",
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("window_start"),
        "actual_count",
        F.greatest(F.col("mean_rate") + correction, F.lit(0.0)).alias("forecast"),
    )


def _build_forecast_features(
    counts: DataFrame, first_minute: int, test_start: int, last_minute: int
) -> DataFrame:
    """Build a feature row per training-set website and minute, including empty minutes, partitioned by day.

    On days with no records in the feed, a website's rows are identical, so they are collapsed into one
    row weighted by ``minutes``.
    """
    lookback = max(LOOKBACK_MINUTES)
    minute = F.col("minute")
    day_start = F.col("day") * MINUTES_PER_DAY
    training = counts.where(minute < test_start)
    mean_rate = F.sum("actual_count") / max(test_start - first_minute, 1)
    websites = training.groupBy("server_name").agg(mean_rate.alias("mean_rate"))
    feed_mean = training.select(mean_rate).scalar()
    feed_counts = written(
        counts.groupBy("minute").agg(F.sum("actual_count").alias("feed_count"))
    )

    # Safe to collect: there is one value per day with records, and timestamps span a few million days at most.
    bounds = feed_counts.select(
        F.explode(
            F.array(minute, F.least(minute + lookback, F.lit(last_minute)))
        ).alias("minute")
    )
    days = {
        day
        for (day,) in bounds.select(F.floor(minute / MINUTES_PER_DAY))
        .distinct()
        .collect()
    }
    days |= set(
        range(
            max(first_minute, test_start) // MINUTES_PER_DAY,
            last_minute // MINUTES_PER_DAY + 1,
        )
    )
    num_idle_days = (
        last_minute // MINUTES_PER_DAY - first_minute // MINUTES_PER_DAY + 1 - len(days)
    )

    day_end = F.least(day_start + MINUTES_PER_DAY - 1, F.lit(last_minute))
    grid = (
        websites.withColumn("day", F.explode(F.lit(sorted(days)).cast("array<bigint>")))
        .withColumn(
            "minute",
            F.explode(
                F.sequence(
                    F.greatest(day_start - lookback, F.lit(first_minute)), day_end
                )
            ),
        )
        .join(counts, ["server_name", "minute"], "left")
        .join(prepare_lookup(feed_counts), "minute", "left")
        .fillna({"actual_count": 0, "feed_count": 0})
        .withColumn("label", F.col("actual_count") - F.col("mean_rate"))
        .withColumn(
            "feed_excess", (F.col("feed_count") / feed_mean - 1) * F.col("mean_rate")
        )
    )
    day_window = Window.partitionBy("server_name", "day").orderBy("minute")
    moving_averages = {
        f"{column}_{minutes}": F.zeroifnull(
            F.avg(column).over(day_window.rowsBetween(-minutes, -1))
        )
        for column in ("label", "feed_excess")
        for minutes in LOOKBACK_MINUTES
    }
    features = grid.withColumns({**moving_averages, "minutes": F.lit(1)}).where(
        minute >= day_start
    )
    if num_idle_days:
        idle_columns = {
            "minute": F.lit(first_minute),
            "minutes": F.lit(num_idle_days * MINUTES_PER_DAY),
        }
        idle_deviations = {
            name: -F.col("mean_rate") for name in ("label", *moving_averages)
        }
        features = features.unionByName(
            websites.withColumns(idle_columns | idle_deviations),
            allowMissingColumns=True,
        )
    return VectorAssembler(
        inputCols=list(moving_averages), outputCol="features"
    ).transform(written(features))


def website_clusters(
    records: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster websites with k-means on their shares of bot, ``categorize`` and ``log`` changes."""
    conditions = {
        "bot_share": F.col("is_bot"),
        "categorize_share": F.col("change_type") == "categorize",
        "log_share": F.col("change_type") == "log",
    }
    shares = written(
        with_payload_fields(
            records,
            server_name=string_at("server_name"),
            is_bot=boolean_at("bot"),
            change_type=string_at("type"),
        )
        .dropna(subset="server_name")
        .groupBy("server_name")
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    if shares.isEmpty():
        return shares.withColumn("cluster_id", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(conditions), outputCol="features"
    ).transform(shares)
    # Iterate until the assignments converge, so each website is closest to its own cluster's centroid.
    model = KMeans(
        k=num_clusters, seed=seed, tol=1e-12, maxIter=500, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
