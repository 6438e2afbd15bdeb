"""Fraud classifier trained on analyst verdicts to predict the fraud probability of each operation."""

import logging
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cardwatch.functions.measures import is_night_operation, log_amount, is_rejected
from cardwatch.functions.times import midnight, seconds_between
from cardwatch.operators.joins import lookup_join
from cardwatch.operators.neighbours import with_neighbours
from cardwatch.rules.guessing import minute_bucket
from cardwatch.schemas import LONG, OPERATION, build_schema
from cardwatch.sources.files import Location
from cardwatch.sources.literals import create_local_df
from cardwatch.sources.scratch import materialize
from cardwatch.sources.table import Table

log = logging.getLogger(__name__)

METRICS_SCHEMA = build_schema(frauds=LONG, genuine=LONG, area_under_roc=DoubleType())
# Sentinel for null features. It is below every valid value, so a tree split can isolate it.
MISSING_FEATURE_VALUE = -99.0
EXAMPLES_PER_TASK = 200_000
MIN_TRAINING_TASKS = 8


def _log_gap(neighbour_col: str) -> Column:
    return F.log1p(seconds_between(f"{neighbour_col}.trans_date", "trans_date"))


def _feature_columns() -> dict[str, Column]:
    return {
        "log_amount": log_amount(),
        "amount_over_habit": log_amount() - F.col("usual_log_amount"),
        "amount_over_previous": log_amount() - log_amount("previous.amt"),
        "rejected": is_rejected(),
        "hour": F.hour("trans_date"),
        **{
            f"is_{op_type.lower()}": F.upper("oper_type") == op_type
            for op_type in ("WITHDRAW", "TRANSFER", "DEPOSIT")
        },
        "gap_to_previous": _log_gap("previous"),
        "gap_to_second_previous": _log_gap("second_previous"),
        "previous_result": F.col("previous.oper_result"),
        "second_previous_result": F.col("second_previous.oper_result"),
        "same_terminal": F.col("terminal") == F.col("previous.terminal"),
        "card_activity": F.log1p("usual_ops"),
        "card_night_share": F.col("usual_night_share"),
        "card_reject_share": F.col("usual_reject_share"),
    }


def build_operation_features(
    operations: DataFrame, verdicts: DataFrame, cutoff: date
) -> DataFrame:
    """Return `features` and `verdict` for labelled operations before `cutoff` and all operations on or after it.

    Operations are deduplicated by `trans_id`, keeping the earliest record. Features use the operation
    itself, the card's two previous operations and the card's pre-cutoff aggregates, so no future data
    leaks into operations on or after the cutoff.
    """
    before_cutoff = F.col("trans_date") < midnight(cutoff)
    deduplicated = (
        operations.dropna(subset=["trans_id", "trans_date"])
        .groupBy("trans_id")
        .agg(F.min(F.struct(*OPERATION.names[1:])).alias("row"))
        .select("trans_id", "row.*")
        .join(verdicts, "trans_id", "left")
    )
    offsets = {"previous": -1, "second_previous": -2}
    fields = ["trans_date", "amt", "oper_result", "terminal"]
    with_lags = (
        with_neighbours(
            deduplicated,
            ["card_num"],
            ["trans_date", "trans_id"],
            minute_bucket(),
            fields,
            offsets,
        )
        .withColumns(
            {
                name: F.when(F.col("card_num").isNotNull(), F.col(name))
                for name in offsets
            }
        )
        .filter(~before_cutoff | F.col("verdict").isNotNull())
    )
    card_stats = (
        operations.filter(before_cutoff)
        .groupBy("card_num")
        .agg(
            F.count("*").alias("usual_ops"),
            F.round(F.avg(log_amount()), 6).alias("usual_log_amount"),
            F.avg(is_night_operation().cast("int")).alias("usual_night_share"),
            F.avg(is_rejected().cast("int")).alias("usual_reject_share"),
        )
    )
    features = [
        F.coalesce(expr.cast("double"), F.lit(MISSING_FEATURE_VALUE))
        for expr in _feature_columns().values()
    ]
    enriched = lookup_join(with_lags, card_stats, ["card_num"], "left")
    return enriched.select(
        "trans_id", "trans_date", "verdict", F.array(*features).alias("features")
    )


def train_fraud_model(
    training_df: DataFrame, seed: int = 0
) -> RandomForestClassificationModel:
    """Fit a random forest on operation features labelled with a `verdict`.

    Random sampling depends on partitioning and row order, so both are derived from the data alone
    to keep training reproducible.
    """
    num_partitions = max(MIN_TRAINING_TASKS, training_df.count() // EXAMPLES_PER_TASK)
    partitioned = training_df.repartition(
        num_partitions, "trans_id"
    ).sortWithinPartitions("trans_id")
    forest = RandomForestClassifier(
        labelCol="verdict", numTrees=40, maxDepth=7, minInstancesPerNode=3, seed=seed
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return forest.fit(
        partitioned.select(
            array_to_vector("features").alias("features"),
            F.col("verdict").cast("double").alias("verdict", metadata=label_metadata),
        )
    )


def score(features_df: DataFrame, model_path: Location) -> DataFrame:
    """Apply the saved model, replacing `features` with a fraud `score` between 0 and 1."""
    model = RandomForestClassificationModel.load(model_path.path)
    predictions = model.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        *features_df.drop("features").columns,
        vector_to_array("probability")[1].alias("score"),
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return class counts and ROC AUC for labelled operations. AUC is null unless both classes are present."""
    labelled = scored.filter(F.col("verdict").isNotNull())
    num_fraud, num_genuine = labelled.select(
        F.count_if(F.col("verdict") == 1), F.count_if(F.col("verdict") == 0)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="verdict"
    )
    auc = evaluator.evaluate(labelled) if num_fraud and num_genuine else None
    log.info(
        "area under ROC on %d held-out frauds and %d genuine operations: %s",
        num_fraud,
        num_genuine,
        auc,
    )
    return create_local_df(
        scored.sparkSession, [(num_fraud, num_genuine, auc)], METRICS_SCHEMA
    )


def train_and_score(
    operations: DataFrame, verdicts: DataFrame, cutoff: date, model_dir: Location
) -> DataFrame:
    """Train on labelled operations before `cutoff` and score all operations on or after it.

    Saves a new model version in `model_dir` and overwrites the `quality` table there with holdout metrics.
    """
    before_cutoff = F.col("trans_date") < midnight(cutoff)
    features_df = materialize(build_operation_features(operations, verdicts, cutoff))
    if features_df.filter(before_cutoff).isEmpty():
        log.warning(
            "there are no verdicts before %s to learn from; every score is 0.5", cutoff
        )
        return features_df.select("trans_id", "trans_date", F.lit(0.5).alias("score"))
    model_path = model_dir.next_numbered("model-")
    train_fraud_model(features_df.filter(before_cutoff)).save(model_path.path)
    scored = materialize(score(features_df.filter(~before_cutoff), model_path))
    Table(model_dir / "quality", METRICS_SCHEMA).replace(evaluate_scores(scored))
    return scored.drop("verdict")
