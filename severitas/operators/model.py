"""The severity model: feature vectors, categorical indexing and a regression forest.

The forest is Spark ML's: training aggregates split statistics on the
executors, and only the trees (at most 2^depth leaves each) reach the driver.
The label is 0/1, so a regression forest's mean prediction is a severity score
in [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from severitas.schema import FEATURE_COLUMNS, LABEL

# Model settings of the analysis: 10 trees of depth at most 4, features with
# at most 3 distinct values treated as categories.
NUM_TREES = 10
MAX_DEPTH = 4
MAX_CATEGORIES = 3
FOREST_SEED = 250


def feature_array(columns: Sequence[str] = FEATURE_COLUMNS):
    return F.array(*[F.col(c).cast("double") for c in columns])


def labeled_vectors(features: DataFrame, label: str = LABEL) -> DataFrame:
    """(label double, features array<double>) for each labelled feature row."""
    return features.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), feature_array().alias("features")
    )


def assembler(columns: Sequence[str] = FEATURE_COLUMNS) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features", handleInvalid="error")


def assemble_features(features: DataFrame, keep: Sequence[str] = ("id", LABEL)) -> DataFrame:
    """Rows with the model's input vector appended, shown as array<double>."""
    vectors = assembler().transform(features)
    return vectors.select(*keep, vector_to_array("features").alias("features"))


def indexer() -> VectorIndexer:
    # 'keep' sends a value first met at scoring time to one extra category.
    return VectorIndexer(
        inputCol="features", outputCol="indexedFeatures",
        maxCategories=MAX_CATEGORIES, handleInvalid="keep",
    )


def category_table(spark: SparkSession, model, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(feature_index, feature_name, value, category) from a fitted VectorIndexer.

    The maps hold at most MAX_CATEGORIES values for each of the features.
    """
    rows = [
        (int(i), columns[int(i)], float(v), int(c))
        for i, values in sorted(model.categoryMaps.items())
        for v, c in sorted(values.items())
    ]
    return spark.createDataFrame(
        rows, "feature_index int, feature_name string, value double, category int"
    )


def forest(
    num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = FOREST_SEED,
    label: str = LABEL,
) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="indexedFeatures", labelCol=label, predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
    )


def fit_forest(
    train: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
    seed: int = FOREST_SEED, label: str = LABEL, cache_input: bool = True,
) -> PipelineModel:
    """Assembler, categorical indexer and regression forest, fitted on ``train``.

    Rows without a label are left out. The seed is fixed, so two fits on the
    same rows and partitioning give the same model. The training rows are
    persisted (memory, spilling to disk) for the fit, because the indexer and
    the forest each pass over them; ``cache_input=False`` skips that when the
    caller has persisted them already.
    """
    pipeline = Pipeline(stages=[
        assembler(), indexer(), forest(num_trees, max_depth, seed, label).setLabelCol(label),
    ])
    labelled = train.filter(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    if not cache_input:
        return pipeline.fit(labelled)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(labelled)
    finally:
        labelled.unpersist()


def forest_stage(model: PipelineModel) -> RandomForestRegressionModel:
    return model.stages[-1]


def tree_shapes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(tree, depth, num_nodes) of each fitted tree."""
    trees = forest_stage(model).trees
    return spark.createDataFrame(
        [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(trees)],
        "tree int, depth int, num_nodes int",
    )


def feature_importances(
    spark: SparkSession, model: PipelineModel, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """(feature_index, feature_name, importance): the forest's importance of each feature.

    Importances are the forest's variance reductions per feature, normalised
    to sum to 1; one value per feature of the model.
    """
    values = forest_stage(model).featureImportances.toArray()
    return spark.createDataFrame(
        [(i, columns[i], float(v)) for i, v in enumerate(values)],
        "feature_index int, feature_name string, importance double",
    )


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("id", LABEL)) -> DataFrame:
    """(keep..., prediction): the mean of the trees' predictions."""
    return model.transform(rows).select(*keep, "prediction")


def leaf_profile(model: PipelineModel, rows: DataFrame, label: str = LABEL) -> DataFrame:
    """(tree, leaf, rows, label_rate): where rows land in each tree, and their label mean."""
    forest_model = forest_stage(model).copy()
    forest_model.setLeafCol("_leaves")
    prefix = PipelineModel(stages=model.stages[:-1])
    leaves = forest_model.transform(prefix.transform(rows))
    exploded = leaves.select(
        F.col(label).cast("double").alias("_label"),
        F.posexplode(vector_to_array("_leaves")).alias("tree", "leaf"),
    )
    return exploded.groupBy("tree", "leaf").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_label").alias("label_rate")
    ).select(
        F.col("tree").cast("int"), F.col("leaf").cast("int"), "rows", "label_rate"
    )


def tree_text(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(tree, line_no, line): the forest's trees as indented text, node by node."""
    text = forest_stage(model).toDebugString
    rows = []
    tree = -1
    line_no = 0
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("Tree "):
            tree += 1
            line_no = 0
        if tree < 0 or not stripped:
            continue
        rows.append((tree, line_no, line.rstrip()))
        line_no += 1
    return spark.createDataFrame(rows, "tree int, line_no int, line string")
