"""The severity model over the labelled feature table: split, fit, score, explain, evaluate."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from severitas.operators import encode, metrics, model, split
from severitas.plans.sql_parts import FEATURE_TABLE_SQL, LABELLED_FEATURES_SQL
from severitas.schema import FEATURE_COLUMNS, ID, LABEL
from severitas.session import is_complete, mark_complete, output_dir, table_fingerprint
from severitas.sources.tables import read_accidents, table_path

THRESHOLD = 0.5


def labelled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature rows with their 'train' / 'test' side."""
    features = encode.labelled(encode.feature_table(read_accidents(spark, tables_dir)))
    return split.train_test_split(features)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled feature row's side, from seed 250 and its id (70% train)."""
    return labelled_split(spark, tables_dir).select(ID, "split")


_SIDE_SQL = (
    "CASE WHEN CAST('0x' || substr(md5('250:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000 "
    "THEN 'train' ELSE 'test' END"
)
SPLIT_FEATURES_SQL = f"SELECT *, {_SIDE_SQL} AS split FROM ({LABELLED_FEATURES_SQL})"
TRAIN_TEST_SPLIT_SQL = f"SELECT id, split FROM ({SPLIT_FEATURES_SQL})"


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on each side of the split."""
    return split.split_counts(train_test_split(spark, tables_dir))


ROW_COUNTS_SQL = (
    "SELECT s.split, count(t.split) AS n FROM (SELECT unnest(['train', 'test']) AS split) s "
    f"LEFT JOIN ({TRAIN_TEST_SPLIT_SQL}) t ON s.split = t.split GROUP BY s.split"
)


def labeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, features): the 0/1 label and the 26 features of each labelled row."""
    return model.labeled_vectors(encode.feature_table(read_accidents(spark, tables_dir)))


_ARRAY_SQL = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + "]"
LABELED_VECTORS_SQL = f"SELECT CAST({LABEL} AS DOUBLE) AS label, {_ARRAY_SQL} AS features FROM ({LABELLED_FEATURES_SQL})"


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its 26-feature model input vector appended."""
    return model.assemble_features(encode.feature_table(read_accidents(spark, tables_dir)))


ASSEMBLE_FEATURES_SQL = f"SELECT id, {LABEL}, {_ARRAY_SQL} AS features FROM ({FEATURE_TABLE_SQL})"


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature rows on the training side of the split."""
    return labelled_split(spark, tables_dir).filter(F.col("split") == "train")


def _test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled feature rows on the held-out side of the split."""
    return labelled_split(spark, tables_dir).filter(F.col("split") == "test")


def index_categorical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with at most 3 distinct training values, and each value's category index."""
    vectors = model.assembler().transform(_train(spark, tables_dir))
    fitted: VectorIndexer = model.indexer().fit(vectors)
    return model.category_table(spark, fitted)


_DISTINCT_VALUES = " UNION ALL ".join(
    f"SELECT DISTINCT {i} AS feature_index, '{c}' AS feature_name, CAST({c} AS DOUBLE) AS value "
    f"FROM ({SPLIT_FEATURES_SQL}) WHERE split = 'train'"
    for i, c in enumerate(FEATURE_COLUMNS)
)
INDEX_CATEGORICAL_FEATURES_SQL = (
    "SELECT CAST(feature_index AS INTEGER) AS feature_index, feature_name, value, "
    "CAST(row_number() OVER (PARTITION BY feature_index, value = 0 ORDER BY value) - 1 "
    "+ CASE WHEN value <> 0 THEN has_zero ELSE 0 END AS INTEGER) AS category FROM ("
    "SELECT *, count(*) OVER (PARTITION BY feature_index) AS k, "
    "max(CASE WHEN value = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY feature_index) AS has_zero "
    f"FROM ({_DISTINCT_VALUES})) WHERE k <= 3"
)


# Bumped when the model's inputs or settings change, so stored models are not reused.
MODEL_LAYOUT = "forest-v2"


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the forest fitted on this folder's records is stored, keyed by their files."""
    source = table_path(tables_dir, "accidents")
    return output_dir(spark, "severity_forest", source, table_fingerprint(spark, source), MODEL_LAYOUT)


def fitted_forest(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    """The severity forest for this folder's records.

    Fitted on the training rows and stored under a key that includes a
    fingerprint of the records' files; later calls load the stored model
    unless ``refit`` is set or the records changed.
    """
    path = model_path(spark, tables_dir)
    if not refit and is_complete(spark, path):
        return PipelineModel.load(path)
    fitted = model.fit_forest(_train(spark, tables_dir))
    fitted.write().overwrite().save(path)
    mark_complete(spark, path)  # a half-written model is fitted again
    return fitted


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the 10-tree, depth-4 regression forest; one row per tree."""
    return model.tree_shapes(spark, fitted_forest(spark, tables_dir, refit=True))


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the forest: the mean of the trees, in [0, 1]."""
    fitted = fitted_forest(spark, tables_dir)
    return model.score(fitted, _test(spark, tables_dir))


def forest_leaf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tree and leaf: held-out rows reaching it and their share of severe accidents."""
    fitted = fitted_forest(spark, tables_dir)
    return model.leaf_profile(fitted, _test(spark, tables_dir))


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each of the 26 features drives the forest's severity score."""
    return model.feature_importances(spark, fitted_forest(spark, tables_dir))


def forest_tree_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted trees as text lines: split feature and threshold per node, prediction per leaf."""
    return model.tree_text(spark, fitted_forest(spark, tables_dir))


def forest_report(features: DataFrame) -> DataFrame:
    """Split labelled feature rows, fit on training rows, score held-out rows, report one row.

    The split rows are persisted (memory, spilling to disk) because the fit
    reads them several times and scoring reads them again. The one-row report
    is computed before the rows are released.
    """
    spark = features.sparkSession
    rows = split.train_test_split(encode.labelled(features)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.filter(F.col("split") == "train")
        test = rows.filter(F.col("split") == "test")
        fitted = model.fit_forest(train, cache_input=False)
        scored = model.score(fitted, test, keep=(LABEL,)).select(
            F.col("prediction").alias("score"), F.col(LABEL).alias("label")
        )
        sizes = rows.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        )
        report = metrics.evaluate(scored, threshold=THRESHOLD).drop("pairs")
        # Both are one-row aggregates; the report row joins them on the driver.
        values = sizes.first().asDict() | report.first().asDict()
        schema = T.StructType(list(sizes.schema.fields) + list(report.schema.fields))
        return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)
    finally:
        rows.unpersist()


def severity_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole model job over the feature table: train/test sizes, cells, ratios, AUC, RMSE."""
    return forest_report(encode.feature_table(read_accidents(spark, tables_dir)))
