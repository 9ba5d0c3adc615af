"""Training job for the bot classifier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestats.operators.bot_detection import (
    area_under_roc,
    fit_bot_classifier,
    build_labelled_changes,
    with_bot_score,
)
from changestats.storage import written

logger = logging.getLogger(__name__)


def train_bot_classifier(records: DataFrame, folder: str) -> DataFrame:
    """Fit on the older labelled records, evaluate on the newest, and return a score for every parseable record.

    Saves the model to ``<folder>/model`` and its test metrics as JSON to ``<folder>/quality``. If the
    training split is missing a class, no model is trained and every score is undecided.
    """
    changes = written(build_labelled_changes(records))
    counts = {
        (split, is_bot): n
        for split, is_bot, n in changes.groupBy("data_split", "is_bot")
        .count()
        .collect()
    }

    def has_both_classes(split: str) -> bool:
        return (split, True) in counts and (split, False) in counts

    model = None
    if has_both_classes("train"):
        model = fit_bot_classifier(changes.where(F.col("data_split") == "train"))
        model.save(f"{folder}/model")
    scored = with_bot_score(changes, model).drop("traits")

    auc = (
        area_under_roc(scored.where(F.col("data_split") == "test"))
        if has_both_classes("test")
        else None
    )
    logger.info("Area under the ROC curve on the test records: %s", auc)
    records.sparkSession.range(1, numPartitions=1).select(
        F.lit(counts.get(("test", True), 0)).alias("test_bots"),
        F.lit(counts.get(("test", False), 0)).alias("test_humans"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    ).write.json(f"{folder}/quality")
    return scored
