"""Predicting which delivered files operators will reject.

Features come from the file's own lines only: the share of lines not in the
exact canonical ``ddd,TICKER`` form, the share the validator calls
malformed, the shares with lower-case tickers, extra fields, other
separators or outer spaces, and the share of distinct lines.  (Size, line
counts, declared counts, compression and feed were tried and carried no
signal.)  A logistic regression (Spark ML, trained on the reviewed files)
scores every unreviewed file.  Quality is measured by
5-fold cross-validation on the reviewed files: each fold is scored by a model
trained on the other four, and the area under the ROC curve is computed over
all out-of-fold scores together.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.lines import MALFORMED
from linefold.operators.validate import classify
from linefold.session import scratch_path
from linefold.sources.tables import lines_once, raw_lines, read_table

# The model's inputs: how much of the file is dirty, and in which ways.
FEATURES = ["raw_dirty", "malformed_share", "lower_ticker", "extra_field", "other_sep",
            "distinct_share", "outer_space"]
# Shares of lines showing each kind of raw dirt, before any cleaning: not
# the exact canonical form, then spaces, case, separators, extra fields.
CANONICAL = r"^[0-9]{3},[A-Z]{1,5}(\.[A-Z])?\z"
RAW_DIRT = {
    "outer_space": r"^ | \z",
    "lower_ticker": r",\s*[a-z]",
    "other_sep": r"[;|]",
    "extra_field": r"^[0-9]{3}\s*,[^,]*,",
}
FOLDS = 5
# Reviewed files of the rarer label below which the AUC says nothing.
LEAST_PER_LABEL = 5

log = logging.getLogger(__name__)


def file_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered file: its features and its review label (or NULL)."""
    indexes = read_table(spark, root, "indexes", "index_code")
    classified = classify(lines_once(raw_lines(spark, root)), indexes)
    dirt = {"raw_dirty": ~F.col("line").rlike(CANONICAL),
            "malformed_share": F.col("status") == MALFORMED,
            **{name: F.col("line").rlike(pattern) for name, pattern in RAW_DIRT.items()}}
    per_file = classified.groupBy("file_id").agg(
        (F.count_distinct("line") / F.count("*")).alias("distinct_share"),
        *[F.avg(found.cast("double")).alias(name) for name, found in dirt.items()])
    files = read_table(spark, root, "feed_files", "file_id", "review_status")
    label = F.when(F.col("review_status") == "rejected", 1.0).when(
        F.col("review_status") == "accepted", 0.0)
    return (files.join(per_file, "file_id", "left").fillna(0.0, FEATURES)
            .select("file_id", label.alias("label"), *FEATURES))


def _pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                               maxIter=200)
    return Pipeline(stages=[assemble, model])


def cross_validated_auc(reviewed: DataFrame, folds: int = FOLDS, seed: int = 7) -> float:
    """Pooled out-of-fold ROC AUC of the model on the reviewed files."""
    assigned = reviewed.withColumn("fold", F.pmod(F.xxhash64("file_id", F.lit(seed)), F.lit(folds)))
    scored = None
    for k in range(folds):
        train = assigned.where(F.col("fold") != k)
        if train.select("label").distinct().count() < 2:
            continue
        part = (_pipeline().fit(train).transform(assigned.where(F.col("fold") == k))
                .select("label", "rawPrediction"))
        scored = part if scored is None else scored.unionByName(part)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored)


def rejection_scores(spark: SparkSession, root: str) -> tuple[DataFrame, float | None]:
    """Scores of the unreviewed files, and the cross-validated AUC on the reviewed ones.

    The AUC is None with fewer than five reviewed files of either label.  With
    one label alone, every file gets its probability; without any, 0.5.
    """
    path = scratch_path(spark, "file-features")
    file_features(spark, root).write.parquet(path)
    features = spark.read.parquet(path)
    reviewed, unreviewed = features.where("label IS NOT NULL"), features.where("label IS NULL")
    counts = {row["label"]: row["count"] for row in reviewed.groupBy("label").count().collect()}
    if len(counts) < 2:
        return unreviewed.select("file_id", F.lit(next(iter(counts), 0.5)).alias("p_rejected")), None
    auc = cross_validated_auc(reviewed) if min(counts.values()) >= LEAST_PER_LABEL else None
    scores = _pipeline().fit(reviewed).transform(unreviewed).select(
        "file_id", vector_to_array("probability")[1].alias("p_rejected"))
    return scores, auc


def rejection_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Chance of rejection for every file no operator has reviewed yet.

    The scores and the model's quality (folds, auc) are written side by side,
    as ``scores`` and ``quality`` in one new folder, which the log names.
    """
    scores, auc = rejection_scores(spark, root)
    folder = scratch_path(spark, "file-rejection")
    scores.write.parquet(f"{folder}/scores")
    spark.createDataFrame([(FOLDS, auc)], "folds int, auc double").write.parquet(f"{folder}/quality")
    log.info("file rejection model in %s: cross-validated AUC %s", folder, auc)
    return spark.read.parquet(f"{folder}/scores")
