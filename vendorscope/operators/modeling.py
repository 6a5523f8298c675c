"""MLlib regressors that learn the composite score from the nine features.

Each model is a ``PipelineModel`` that reads the feature columns directly.  Training is distributed:
tree learners aggregate split statistics per partition and least squares
aggregates a 10x10 Gram matrix; only those summaries reach the driver.

Reproducibility: bagging, split sampling and boosting draw per-partition
random streams, so the training rows are hash-partitioned on the pair key into
the configured number of partitions and sorted within each, giving
the same model for the same rows and settings in every job.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from vendorscope.config import FEATURES, MODEL_NAMES, ShortlistConfig
from vendorscope.operators.least_squares import LeastSquares

VECTOR = "feature_vector"
LABEL = "score"
KEY = ("supplier_id", "item_id")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol=VECTOR, handleInvalid="error")


def estimators(config: ShortlistConfig, tree_memory_mb: int = 128) -> dict[str, Pipeline]:
    """The four untrained pipelines, keyed by model name.

    ``tree_memory_mb`` bounds the split statistics each task of a tree learner
    allocates; ``config.tree_memory_mb`` overrides it when set.
    """
    memory = config.tree_memory_mb or tree_memory_mb
    common = {"featuresCol": VECTOR, "labelCol": LABEL, "predictionCol": "prediction"}
    regressors = {
        "random_forest": RandomForestRegressor(
            numTrees=config.forest_trees,
            featureSubsetStrategy="all",
            maxDepth=config.forest_depth,
            maxBins=config.max_bins,
            impurity="variance",
            seed=config.seed,
            checkpointInterval=10,
            maxMemoryInMB=memory,
            **common,
        ),
        "decision_tree": DecisionTreeRegressor(
            maxDepth=config.tree_depth,
            maxBins=config.max_bins,
            impurity="variance",
            seed=config.seed,
            checkpointInterval=10,
            maxMemoryInMB=memory,
            **common,
        ),
        "gradient_boosting": GBTRegressor(
            maxIter=config.boosting_rounds,
            maxDepth=config.boosting_depth,
            stepSize=config.boosting_rate,
            lossType="squared",
            maxBins=config.max_bins,
            seed=config.seed,
            checkpointInterval=10,
            maxMemoryInMB=memory,
            **common,
        ),
    }
    pipelines = {name: Pipeline(stages=[_assembler(), regressor]) for name, regressor in regressors.items()}
    return pipelines | {"linear": Pipeline(stages=[LeastSquares(FEATURES, LABEL)])}


def training_layout(df: DataFrame, partitions: int) -> DataFrame:
    """Rows in a deterministic layout: hash partitions on the key, sorted within."""
    return df.repartition(partitions, *KEY).sortWithinPartitions(*KEY)


def tree_memory_budget(spark: SparkSession) -> int:
    """Split-statistics megabytes per task that the heap can hold for every concurrent task.

    A quarter of the heap (local mode: the JVM's; cluster: ``spark.executor.memory``)
    divided among the task slots, kept between 16 and 256 MB.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2**20
        slots = sc.defaultParallelism
    else:
        heap_mb = sc._jvm.org.apache.spark.util.Utils.memoryStringToMb(spark.conf.get("spark.executor.memory", "1g"))
        slots = int(spark.conf.get("spark.executor.cores", "1")) // int(spark.conf.get("spark.task.cpus", "1"))
    return int(max(16, min(256, heap_mb / (4 * max(1, slots)))))


def fit_models(
    train: DataFrame, config: ShortlistConfig, names: tuple[str, ...] = MODEL_NAMES
) -> dict[str, PipelineModel]:
    """Fit the named models on ``train`` (rows already laid out and persisted).

    The fits run at the same time: each is a long row of small Spark jobs that leave most cores idle.
    """
    spark = train.sparkSession
    pipelines = estimators(config, tree_memory_budget(spark))
    with ThreadPoolExecutor(max(1, len(names))) as pool:
        fits = {name: pool.submit(inheritable_thread_target(spark)(pipelines[name].fit), train) for name in names}
        return {name: fit.result() for name, fit in fits.items()}


def predict(df: DataFrame, models: Mapping[str, PipelineModel], prefix: str = "pred_") -> DataFrame:
    """Add one ``<prefix><name>`` column per model, in a single pass over ``df``."""
    out = df
    for name, model in models.items():
        out = model.transform(out).withColumnRenamed("prediction", f"{prefix}{name}").drop(VECTOR)
    return out


def save_model(model: PipelineModel, path: str) -> None:
    """Write ``model`` to ``path``, replacing whatever model was stored there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_columns() -> list:
    return [F.col(f).cast("double").alias(f) for f in FEATURES]
