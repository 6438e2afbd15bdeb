"""Card segmentation by usage pattern, so that thresholds can be set per segment."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.measures import is_night_operation, log_amount, is_rejected
from cardwatch.session import run_concurrently
from cardwatch.sources.files import Location
from cardwatch.sources.scratch import materialize

FEATURES = ["log_amt", "cash_share", "reject_share", "night_share"]
CASH_TYPES = ["WITHDRAW", "DEPOSIT"]


def build_card_features(operations: DataFrame) -> DataFrame:
    """Compute each card's mean log amount and its shares of cash, rejected and night operations."""
    conditions = {
        "cash_share": F.col("oper_type").isin(CASH_TYPES),
        "reject_share": is_rejected(),
        "night_share": is_night_operation(),
    }
    return (
        operations.dropna(subset=["card_num", "trans_date", "amt"])
        .groupBy("card_num")
        .agg(
            F.avg(log_amount()).alias("log_amt"),
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def fit_segments(
    features_df: DataFrame, num_segments: int, num_runs: int = 3
) -> PipelineModel:
    """Scale and cluster card features. K-means can converge to a local minimum, so keep the best of `num_runs`."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    preprocessor = Pipeline(
        stages=[assembler, StandardScaler(inputCol="raw", outputCol="scaled")]
    ).fit(features_df)
    scaled = preprocessor.transform(features_df).select("scaled")
    # Unlike the block solver, the row solver handles fewer distinct cards than segments.
    estimators = [
        KMeans(
            featuresCol="scaled",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            tol=0.01,
            solver="row",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *[partial(estimator.fit, scaled) for estimator in estimators],
    )
    return PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def segment_cards(
    operations: DataFrame, model_dir: Location, num_segments: int = 5
) -> DataFrame:
    """Return each card's features and `segment`, saving the fitted pipeline as a new version in `model_dir`."""
    features_df = materialize(build_card_features(operations))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    model = fit_segments(features_df, num_segments)
    model.save(model_dir.next_numbered("model-").path)
    return model.transform(features_df).select(*features_df.columns, "segment")
