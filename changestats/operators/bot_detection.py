"""Detect unflagged bot activity with a per-change classifier and per-editor heuristics."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestats.functions.changes import BOT, bot_label, size_change
from changestats.functions.json_fields import (
    Payload,
    boolean_at,
    string_at,
    with_payload_fields,
)
from changestats.functions.text import fingerprint, normalize_to_template, extract_terms
from changestats.functions.windows import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    plus_seconds,
)
from changestats.operators.documents import get_latest_changes
from changestats.operators.ordered import (
    RangePartitionedWindow,
    previous_non_null,
    row_number,
)
from changestats.operators.records import POSITION_COLUMNS

# The bot flag and user name are excluded because the model must generalize to unseen editors.
CATEGORY_FIELDS = ("type", "namespace", "minor", "patrolled", "log_type", "server_name")
FEATURE_COUNT = 2**14
NEUTRAL_SCORE = 0.5

# Humans rarely save changes within RAPID_SECONDS of each other. A gap over BREAK_SECONDS ends a session.
RAPID_SECONDS = 15
BREAK_SECONDS = 30 * MINUTE
# The change count at which the small-sample discount halves an editor's score.
EVIDENCE_HALF_SATURATION = 10


def change_traits(payload: Payload) -> Column:
    """Return a change's categorical features and comment terms as an array of tokens."""
    comment = payload.string("comment")
    size_delta = size_change(payload)
    size_bucket = F.signum(size_delta) * F.floor(F.log2(F.abs(size_delta) + 1))
    features = {
        **{name: payload.scalar_text(name) for name in CATEGORY_FIELDS},
        "size": size_bucket,
        "comment_length": F.floor(F.log2(F.length(comment) + 1)),
        "comment_outline": normalize_to_template(comment),
    }
    tokens = F.array(
        *(
            F.concat_ws("=", F.lit(f"#{name}"), value)
            for name, value in features.items()
        )
    )
    return F.array_union(tokens, extract_terms(F.coalesce(comment, F.lit(""))))


def build_labelled_changes(
    records: DataFrame, test_seconds: int = 2 * HOUR
) -> DataFrame:
    """Return ``traits``, ``is_bot`` and ``data_split`` for each record whose payload is a JSON object.

    The most recently arrived labelled records form the test set, since a model scores data newer than its training set.
    """
    test_start = plus_seconds(
        records.select(F.max("arrived_at")).scalar(), -test_seconds
    )
    split = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(F.col("arrived_at") > test_start, "test")
        .otherwise("train")
    )
    return (
        with_payload_fields(
            records,
            is_readable=Payload.is_object,
            is_bot=boolean_at("bot"),
            traits=change_traits,
        )
        .where("is_readable")
        .select(*POSITION_COLUMNS, split.alias("data_split"), "is_bot", "traits")
        .distinct()
    )


def fit_bot_classifier(changes: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed ``traits``. ``changes`` must contain both classes."""
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=FEATURE_COUNT,
            binary=True,
        ),
        LogisticRegression(regParam=0.1, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        changes.select("traits", F.col("is_bot").cast("double").alias("label"))
    )


def with_bot_score(changes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``bot_score``, the predicted bot probability, or ``NEUTRAL_SCORE`` if there is no model."""
    if model is None:
        return changes.withColumn("bot_score", F.lit(NEUTRAL_SCORE))
    return model.transform(changes).select(
        *changes.columns, vector_to_array("probability")[1].alias("bot_score")
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of ``bot_score`` against the ``is_bot`` label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score")
    return evaluator.evaluate(
        predictions.select("bot_score", F.col("is_bot").cast("double").alias("label"))
    )


def score_unflagged_bots(records: DataFrame) -> DataFrame:
    """Rank editors whose changes are mostly unflagged by a heuristic bot score.

    The score uses three signals between 0 and 1. ``rhythm`` is the fraction of in-session gaps that are rapid,
    ``templating`` the fraction of changes that use the editor's most frequent comment template, and
    ``page_spread`` the fraction of consecutive changes that switch pages. ``bot_score`` is their mean,
    discounted for editors with few changes. Changes are deduplicated by ``doc_id``.
    """
    changes = get_latest_changes(
        records,
        "record_ts",
        user_name=string_at("user"),
        label=bot_label,
        page=lambda payload: F.array(
            payload.string("server_name"), payload.string("title")
        ),
        template=_comment_template,
    ).dropna(subset="user_name")
    editor_window = RangePartitionedWindow.evenly(
        changes, ["user_name"], ["record_ts", "doc_id"]
    )
    gap_seconds = micros_between("before.record_ts", "record_ts") / MICROS_PER_SECOND
    aggregations = {
        "change_count": F.count("*"),
        "flagged": F.count_if(F.col("label") == BOT),
        "rapid_gaps": F.count_if(gap_seconds <= RAPID_SECONDS),
        "working_gaps": F.count_if(gap_seconds <= BREAK_SECONDS),
        "page_changes": F.count_if(F.col("page") != F.col("before.page")),
    }
    editor_stats = (
        editor_window.scan(before=previous_non_null(F.struct("record_ts", "page")))
        .rows()
        .groupBy("user_name", "template")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("user_name")
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.max(F.when(F.col("template").isNotNull(), F.col("change_count"))).alias(
                "templated"
            ),
        )
    )
    count = F.col("change_count")
    signals = {
        "rhythm": F.zeroifnull(F.try_divide("rapid_gaps", "working_gaps")),
        "templating": F.zeroifnull(F.col("templated") / count),
        "page_spread": F.zeroifnull(F.try_divide("page_changes", count - 1)),
    }
    scores = (
        editor_stats.where(F.col("flagged") * 2 < count)
        .select(
            "user_name",
            "change_count",
            *(signal.alias(name) for name, signal in signals.items()),
        )
        .withColumn(
            "bot_score",
            sum(map(F.col, signals))
            / len(signals)
            * count
            / (count + EVIDENCE_HALF_SATURATION),
        )
    )
    rank_window = RangePartitionedWindow.evenly(
        scores.withColumn("_descending", -F.col("bot_score")),
        [],
        ["_descending", "user_name"],
    )
    return (
        rank_window.scan(score_rank=row_number())
        .rows()
        .select("score_rank", *scores.columns)
    )


def _comment_template(payload: Payload) -> Column:
    """Return a fingerprint of the comment's template, or null if the comment is empty or only plain words."""
    template = normalize_to_template(payload.string("comment"))
    return F.when(~template.isin("", "a"), fingerprint(template))
