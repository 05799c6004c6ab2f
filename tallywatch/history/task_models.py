"""Models of task duration and failure.

The train/test split is by stage, since tasks in the same stage are too similar and would leak into the test set.
Each model returns the test tasks with predicted and actual values, or an empty result if there is no training data.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.history.log_format import SETTINGS
from tallywatch.history.tables import (
    STAGE_ATTEMPT_KEY,
    BYTE_COUNTS,
    History,
    task_failed,
)
from tallywatch.operators.skew import salted_left_join, tiled_left_join
from tallywatch.storage import checkpoint, create_temp_dir

_HOLDOUT_MODULUS = 5


def task_duration_model(history: History) -> DataFrame:
    """Predict the duration of successful tasks by weighted linear regression on their byte counts.

    Errors grow with task size, so a task at k times the 90th percentile of duration or bytes (k > 1) gets
    weight 1 / k^2. This also keeps a single straggler or outlier byte count from dominating the fit.
    """
    metric_cols = ["duration_ms", *BYTE_COUNTS]
    tasks = checkpoint(
        history.successful_tasks(*metric_cols).select(
            "app_id", "task_id", "stage_id", *metric_cols
        )
    )
    train_df, test_df = _train_test_split(
        VectorAssembler(inputCols=list(BYTE_COUNTS), outputCol="features").transform(
            tasks
        )
    )
    output_cols = ["app_id", "task_id", "duration_ms"]
    size_exprs = [
        F.abs("duration_ms"),
        sum(F.abs(name).cast("double") for name in BYTE_COUNTS),
    ]
    p90_sizes = train_df.agg(
        *(F.percentile_approx(size, 0.9) for size in size_exprs)
    ).first()
    if None in tuple(p90_sizes):
        return test_df.select(*output_cols, F.lit(0.0).alias("predicted_ms")).limit(0)

    scale = F.greatest(
        F.lit(1),
        *(size / max(p90, 1) for size, p90 in zip(size_exprs, p90_sizes, strict=True)),
    )
    weighted_df = train_df.withColumn("weight", scale**-2)
    model = LinearRegression(
        labelCol="duration_ms", weightCol="weight", solver="normal"
    ).fit(weighted_df)
    return model.transform(test_df).select(
        *output_cols, F.greatest("prediction", F.lit(0.0)).alias("predicted_ms")
    )


def task_failure_model(history: History, hashed_features: int = 1 << 15) -> DataFrame:
    """Predict each task's failure probability by logistic regression on features available at launch time.

    Feature hashing keeps the model size independent of the fleet size.
    """
    features = {
        **{
            name: F.col(name)
            for name in ("app_name", *SETTINGS, "task_type", "host", "stage_name")
        },
        "executor_shape": F.concat_ws("/", "executor_memory", "executor_cores"),
        "workload_on_shape": F.concat_ws(
            "/", "executor_memory", "task_type", F.size("parent_ids") > 0
        ),
        "is_retry": F.col("task_attempt") > 0,
        "stage_size": F.floor(F.log2("planned_tasks")).cast("string"),
        "stage_parents": F.array_size("parent_ids").cast("string"),
    }
    launch_cols = ["task_type", "task_attempt", "host"]
    stage_cols = ["stage_name", "planned_tasks", "parent_ids"]
    history = history.parsed_once(
        ["applications", "stage_submissions", "tasks"],
        ["app_name", *SETTINGS, *stage_cols, *launch_cols],
    )
    tasks = checkpoint(
        history.tasks(*launch_cols).select(
            *STAGE_ATTEMPT_KEY, "task_id", *launch_cols, task_failed().alias("failed")
        )
    )
    stages = history.submitted_stages(*stage_cols)
    tasks_with_stage = tiled_left_join(
        tasks, stages, STAGE_ATTEMPT_KEY, F.shiftright("task_id", 16)
    )
    features_df = salted_left_join(
        tasks_with_stage,
        history.applications("app_name", *SETTINGS),
        ["app_id"],
        "task_id",
    ).select(
        "app_id",
        "task_id",
        "stage_id",
        "failed",
        *(expr.alias(name) for name, expr in features.items()),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=hashed_features
    )
    train_df, test_df = _train_test_split(
        checkpoint(hasher.transform(features_df).drop(*features))
    )
    output_cols = ["app_id", "task_id", "failed"]
    if train_df.isEmpty():
        return test_df.select(*output_cols, F.lit(0.0).alias("risk")).limit(0)

    estimator = LogisticRegression(
        family="binomial", regParam=0.001, standardization=False, maxIter=25
    )
    # Save and reload the model to drop its session reference, which cannot always be serialized to executors.
    path = f"{create_temp_dir(train_df.sparkSession, 'task-failure')}/model"
    estimator.fit(train_df.withColumn("label", F.col("failed").cast("double"))).save(
        path
    )
    model = LogisticRegressionModel.load(path)
    return model.transform(test_df).select(
        *output_cols, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _train_test_split(tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_holdout = F.col("stage_id") % _HOLDOUT_MODULUS == 0
    return tasks.where(~is_holdout), tasks.where(is_holdout)
