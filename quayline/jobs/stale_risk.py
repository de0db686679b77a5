"""A model that predicts the probability of a table being stale at its next health check."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.frames import MaterializedFrame, literal_rows
from quayline.functions.columns import zero_if_null
from quayline.functions.times import MINUTE, elapsed, timestamp_literal
from quayline.operators.health import READING_ORDER
from quayline.operators.health_trends import with_staleness
from quayline.operators.timelines import (
    Timeline,
    apply_over_timelines,
    find_skewed_keys,
)
from quayline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SCORE_TABLE = "stale_risk"
QUALITY_TABLE = "stale_risk_quality"

# Risk scores are rounded to this many decimals, which also bounds the cost of computing ROC AUC.
_RISK_DECIMALS = 4
_FEATURE_COUNT = 6


def build_training_examples(
    health_log_df: DataFrame, catalog: DataFrame, target_server: str
) -> DataFrame:
    """Build one example per target reading, with the label ``is_stale`` and features in ``inputs``.

    To avoid leakage, features use only the reading's timestamp, its threshold and earlier readings.
    """
    readings_df = with_staleness(health_log_df, catalog, target_server).select(
        "table_id",
        *READING_ORDER,
        "max_datetime",
        "threshold",
        "lag_minutes",
        "is_stale",
    )
    stale_flag = F.col("is_stale").cast("int")

    def log_ratio_to_threshold(minutes: Column) -> Column:
        return F.log1p(F.greatest(minutes, F.lit(0))) - F.log1p(
            F.greatest("threshold", F.lit(0))
        )

    add_history = partial(
        Timeline.scan,
        previous=["is_stale", "lag_minutes", "max_datetime"],
        totals={"seen": F.lit(1), "seen_stale": stale_flag},
    )
    skewed_keys = find_skewed_keys(health_log_df, "table_id")
    history_df = apply_over_timelines(
        add_history, readings_df.distinct(), "table_id", READING_ORDER, skewed_keys
    )
    was_stale = F.col("previous.is_stale").eqNullSafe(True)
    past_stale_count = F.col("seen_stale") - stale_flag
    past_fresh_count = F.col("seen") - 1 - past_stale_count
    lag_if_idle = elapsed(F.col("previous.max_datetime"), F.col("log_datetime"), MINUTE)
    features = [
        was_stale,
        F.log((past_stale_count + 0.5) / (past_fresh_count + 0.5)),
        F.col("previous.max_datetime").isNull(),
        log_ratio_to_threshold(F.col("previous.lag_minutes")),
        log_ratio_to_threshold(lag_if_idle),
        lag_if_idle > F.col("threshold"),
    ]
    return history_df.select(
        "table_id",
        *READING_ORDER,
        "is_stale",
        was_stale.alias("was_stale"),
        F.array(*(zero_if_null(feature.cast("double")) for feature in features)).alias(
            "inputs"
        ),
    )


def train(examples_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not exist yet.

    One stale and one fresh example with all-zero features are added as a weak prior, so empty or
    single-class training data still produces a near-constant model.
    """
    prior_rows = [([0.0] * _FEATURE_COUNT, is_stale) for is_stale in (False, True)]
    prior_df = literal_rows(
        examples_df.sparkSession, prior_rows, "inputs array<double>, is_stale boolean"
    )
    examples_df = examples_df.select(*prior_df.columns).union(prior_df)
    training_df = examples_df.select(
        array_to_vector("inputs").alias("features"),
        F.col("is_stale").cast("double").alias("label"),
    )
    LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training_df).save(
        model_path
    )


def score(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Score examples with the saved model, adding a ``risk`` column between 0 and 1."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(
        examples_df.withColumn("features", array_to_vector("inputs"))
    )
    risk = F.round(vector_to_array("probability")[1], _RISK_DECIMALS)
    return scored_df.select(*examples_df.columns, risk.alias("risk"))


def compute_roc_auc(scored_df: DataFrame, scorers: dict[str, Column]) -> DataFrame:
    """Compute ROC AUC per ``scorer``: the probability of ranking a stale reading above a fresh one.

    Ties count as half. Readings are aggregated by score first, so only distinct scores are sorted.
    """
    map_args = (
        arg
        for name, value in scorers.items()
        for arg in (F.lit(name), value.cast("double"))
    )
    cumulative_fresh = F.sum("fresh").over(
        Window.partitionBy("scorer").orderBy("score")
    )
    concordant_pairs = F.sum(
        F.col("stale") * (F.col("fresh_so_far") - F.col("fresh") / 2)
    )
    return (
        scored_df.select(
            "is_stale", F.explode(F.create_map(*map_args)).alias("scorer", "score")
        )
        .groupBy("scorer", "score")
        .agg(
            F.count_if("is_stale").alias("stale"),
            F.count_if(~F.col("is_stale")).alias("fresh"),
        )
        .withColumn("fresh_so_far", cumulative_fresh)
        .groupBy("scorer")
        .agg(
            F.try_divide(concordant_pairs, F.sum("stale") * 1.0 * F.sum("fresh")).alias(
                "roc_area"
            )
        )
    )


def train_and_score(
    warehouse: Warehouse, examples_df: DataFrame, split_date: date, model_path: str
) -> DataFrame:
    """Train on examples before ``split_date``, score the rest, and persist the scores and ROC AUC.

    The model is evaluated against a baseline that predicts the previous reading's staleness.
    """
    materialized_df = MaterializedFrame(examples_df).rows
    is_training = F.col("log_datetime") < timestamp_literal(split_date)
    train(materialized_df.filter(is_training), model_path)
    scored_df = score(materialized_df.filter(~is_training), model_path)
    saved_scores_df = warehouse.replace(SCORE_TABLE, scored_df.drop("inputs")).read()
    scorers = {"model": F.col("risk"), "baseline": F.col("was_stale")}
    metrics_df = warehouse.replace(
        QUALITY_TABLE, compute_roc_auc(saved_scores_df, scorers)
    ).read()
    for scorer, auc in metrics_df.take(len(scorers)):
        logger.info("area under the ROC curve of the %s: %s", scorer, auc)
    return saved_scores_df
