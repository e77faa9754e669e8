"""Churn and payment propensity models for the coming week.

A *snapshot* holds a user's features as of the end of one day and labels from the following week. Models are trained
on snapshots from earlier weeks, whose labels were known by the cutoff, and score the snapshot taken at the cutoff.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.days import DAYS_PER_WEEK
from houselights.functions.numbers import sum_or_zero
from houselights.functions.times import day_index
from houselights.operators.sets import union_by_name
from houselights.operators.summary import filter_identified
from houselights.scratch import materialize

# Expressions summed over each user's history. Rows with ``visits`` come from the summary; the rest are payments.
HISTORY_AGGREGATES = {
    "active_days": "visits",
    "recent_visits": "visits * pow(0.5, age / 7)",
    "plays": "vv_num",
    "gifts": "gift_num",
    "prior_payments": "payments",
    "recent_payments": "payments * pow(0.5, age / 14)",
}

# Model features, each transformed with log1p. Rates add three days to the tenure so one visit does not inflate them.
FEATURES = {
    "idle_days": "idle_days",
    "missed_visits": "idle_days * active_days / (tenure - idle_days + 3)",
    "recent_visits": "recent_visits",
    "tenure": "tenure",
    "plays_per_day": "plays / (tenure + 3)",
    "gifts_per_visit": "gifts / active_days",
    "prior_payments": "prior_payments",
    "recent_payments": "recent_payments",
}


def user_snapshots(
    summary: DataFrame, payments: DataFrame, cutoff: int, training_weeks: int
) -> DataFrame:
    """Build user snapshots at the cutoff (``weeks_back`` 0) and for each of the preceding ``training_weeks`` weeks."""
    events = union_by_name(
        summary.selectExpr("uuid", "date", "1 AS visits", "vv_num", "gift_num"),
        payments.filter(F.col("money") > 0).selectExpr("uuid", "date", "1 AS payments"),
    )
    age = F.col("age")
    snapshot_events = (
        filter_identified(events)
        .withColumn(
            "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(training_weeks)))
        )
        .withColumn(
            "age",
            day_index(F.lit(cutoff))
            - DAYS_PER_WEEK * F.col("weeks_back")
            - day_index("date"),
        )
        .filter(age >= -DAYS_PER_WEEK)
    )
    visit_age = F.when((age >= 0) & F.isnotnull("visits"), age)
    snapshots = snapshot_events.groupBy("uuid", "weeks_back").agg(
        F.min(visit_age).alias("idle_days"),
        (F.max(visit_age) + 1).alias("tenure"),
        *(
            sum_or_zero(F.when(age >= 0, F.expr(expr))).alias(name)
            for name, expr in HISTORY_AGGREGATES.items()
        ),
        (F.count(F.when(age < 0, F.col("visits"))) == 0).alias("churned"),
        (F.count(F.when(age < 0, F.col("payments"))) > 0).alias("paid"),
    )
    return snapshots.filter(F.isnotnull("idle_days"))


def _with_features(snapshots: DataFrame) -> DataFrame:
    feature_cols = (F.log1p(F.expr(feature)) for feature in FEATURES.values())
    return snapshots.withColumn("features", array_to_vector(F.array(*feature_cols)))


def train_propensity_model(
    snapshots: DataFrame, label_col: str, model_path: str
) -> None:
    """Fit a logistic regression on a boolean label column of the snapshots and save it to a new directory."""
    examples = _with_features(snapshots).select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    # Add one all-zero example per class so the fit is well defined when the history is too short to contain both.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES)))
    pseudo_examples = snapshots.sparkSession.range(0, 2, 1, 1).select(
        zero_vector, F.col("id").cast("double")
    )
    LogisticRegression(regParam=0.01, tol=1e-5).fit(
        examples.union(pseudo_examples)
    ).save(model_path)


def score_propensity(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the positive-class probability that a saved model predicts for each snapshot."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(snapshots)
    )
    return predictions.select(
        *snapshots.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def weekly_propensity_scores(
    summary: DataFrame,
    payments: DataFrame,
    cutoff: int,
    label_col: str,
    model_path: str,
    training_weeks: int = 2,
) -> DataFrame:
    """Train on the weeks before the cutoff, then score every user seen by then for ``churned`` or ``paid``.

    ``training_weeks`` caps the number of labelled rows per user. Each row's features still cover the full history.
    """
    snapshots = materialize(
        user_snapshots(summary, payments, cutoff, training_weeks), "snapshots"
    )
    train_propensity_model(snapshots.filter("weeks_back > 0"), label_col, model_path)
    return score_propensity(snapshots.filter("weeks_back = 0"), model_path)
