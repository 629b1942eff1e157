"""Incident model: fitting on labelled minutes, storing, loading, and measuring on history."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.functions.dates import MICROS_PER_MINUTE
from panelflow.operators.scoring import FEATURE_PARTS, feature_columns, linear_score, logistic

# Half of this times the sum of squared weights is added to the mean log loss.
PENALTY = 0.001
# Where all labels are alike no finite intercept is the best; this one is within 3e-9 of it.
LARGEST_INTERCEPT = 20.0
THRESHOLDS = [k / 20 for k in range(1, 20)]

Scaler = Mapping[str, tuple[float, float]]


@dataclasses.dataclass(frozen=True)
class IncidentModel:
    """Centre and scale of each metric, and the fitted pipeline from features to a probability."""

    scaler: Scaler
    pipeline: PipelineModel

    @property
    def weights(self) -> dict[str, float]:
        """One weight per feature column, and ``intercept``."""
        assembler, regression = self.pipeline.stages
        intercept = max(-LARGEST_INTERCEPT, min(LARGEST_INTERCEPT, regression.intercept))
        return {"intercept": intercept, **dict(zip(assembler.getInputCols(), regression.coefficients.toArray().tolist()))}

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the scaler and the pipeline in a new folder; an existing one is an error."""
        rows = [(metric, center, scale) for metric, (center, scale) in self.scaler.items()]
        spark.createDataFrame(rows, "metric string, center double, scale double").coalesce(1).write.parquet(f"{path}/scaler")
        self.pipeline.save(f"{path}/pipeline")


def load_model(spark: SparkSession, path: str) -> IncidentModel:
    """A model that ``IncidentModel.save`` stored."""
    scaler = {r["metric"]: (r["center"], r["scale"]) for r in spark.read.parquet(f"{path}/scaler").collect()}
    return IncidentModel(scaler, PipelineModel.load(f"{path}/pipeline"))


def fit_scaler(rows: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation of each column over all its values; scale 1 where they do not vary."""
    found = rows.agg(*[f(c).alias(name + c) for c in cols for name, f in (("m_", F.avg), ("s_", F.stddev_pop))]).first()
    return {c: (found["m_" + c] or 0.0, found["s_" + c] or 1.0) for c in cols}


def scale_features(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Features of unscaled metrics as the scaler would have given them.

    A mean moves and stretches with its metric, a deviation only stretches; so one pass of
    rolling features serves any number of scalers.
    """
    out = {}
    for metric, (center, scale) in scaler.items():
        for part in FEATURE_PARTS:
            shift = 0.0 if part == "_std" else center
            out[metric + part] = (F.col(metric + part) - F.lit(shift)) / F.lit(scale)
    return features.withColumns(out)


def incident_minutes(reports: DataFrame) -> DataFrame:
    """Every whole minute in ``started_at <= minute < ended_at`` of each report, copies of a report taken once.

    A report without an end holds no minute.
    """
    first = F.ceil(F.unix_micros("started_at") / MICROS_PER_MINUTE)
    last = F.ceil(F.unix_micros("ended_at") / MICROS_PER_MINUTE) - 1
    held = reports.dropDuplicates(["incident_id"]).filter(F.col("ended_at").isNotNull()).filter(first <= last)
    return held.select("incident_id", "entity", "started_at", F.explode(F.sequence(first, last)).alias("at")).withColumn(
        "minute", F.timestamp_micros(F.col("at") * MICROS_PER_MINUTE)).drop("at")


def label_minutes(features: DataFrame, reports: DataFrame) -> DataFrame:
    """``features`` with ``label`` 1.0 where a report of the same service holds the minute, else 0.0."""
    marked = incident_minutes(reports).select("entity", "minute").distinct().withColumn("label", F.lit(1.0))
    return features.join(marked, ["entity", "minute"], "left").fillna(0.0, ["label"])


def fit_pipeline(rows: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """Logistic regression of ``label`` on the features of ``cols``; rows with a NULL feature are left out.

    The weights minimise the mean log loss plus half of ``PENALTY`` times their sum of squares, the
    intercept free.
    """
    terms = feature_columns(cols)
    # Rows to score may lack a feature, which then gives no probability.
    assembler = VectorAssembler(inputCols=terms, outputCol="features", handleInvalid="keep")
    regression = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-14, maxIter=1000)
    return Pipeline(stages=[assembler, regression]).fit(rows.select("label", *terms).dropna())


def measure_model(rows: DataFrame, weights: Mapping[str, float]) -> dict[str, float | None]:
    """Mean log loss, and share of pairs of a marked and an unmarked minute that the model ranks right.

    Ties count half.  Both are None without rows, the second also where all labels are alike.
    """
    scored = rows.select("label", linear_score(weights).alias("linear"))
    loss = F.greatest("linear", F.lit(0.0)) + F.log1p(F.exp(-F.abs("linear"))) - F.col("label") * F.col("linear")
    found = scored.agg(F.avg(loss).alias("log_loss"), F.countDistinct("label").alias("labels")).first()
    ranking = BinaryClassificationEvaluator(rawPredictionCol="linear", metricName="areaUnderROC", numBins=0)
    return {"log_loss": found["log_loss"], "auc": ranking.evaluate(scored) if found["labels"] == 2 else None}


def count_alerts(scores: DataFrame, reports: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Per alert threshold: reports with a scored minute, those caught, mean minutes to the first alert, alerts, and alerts in no report.

    An alert is a scored minute at or above the threshold.  All thresholds are counted in one pass:
    each minute knows how many of the (ascending) thresholds it reaches, each report keeps its first
    minute per such level, and what is caught at a level is caught at all lower ones.
    """
    spark = scores.sparkSession
    reached = sum((F.col("score") >= F.lit(t)).cast("int") for t in thresholds)
    met = scores.select("entity", "minute", reached.alias("level")).join(incident_minutes(reports), ["entity", "minute"], "left")
    met = met.groupBy("incident_id", "started_at", "level").agg(
        F.min("minute").alias("minute"), F.count(F.lit(1)).alias("n"))
    # Step 0 is reached by every scored minute.
    steps = spark.createDataFrame([(0, None), *enumerate(thresholds, 1)], "step int, threshold double")

    # Overlapping reports repeat a minute, so alerts are counted on the scores alone.
    alerts = scores.groupBy(reached.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    alerts = alerts.select(F.explode(F.sequence(F.lit(0), "level")).alias("step"), "n").groupBy("step").agg(F.sum("n").alias("n_alerts"))
    by_report = met.select(F.explode(F.sequence(F.lit(0), "level")).alias("step"), "incident_id", "started_at", "minute", "n")
    by_report = by_report.groupBy("step", "incident_id", "started_at").agg(F.min("minute").alias("minute"), F.sum("n").alias("n"))
    delay = (F.unix_micros("minute") - F.unix_micros("started_at")) / MICROS_PER_MINUTE
    caught = by_report.groupBy("step").agg(
        F.count("incident_id").alias("n_caught"), F.avg(delay).alias("mean_delay"),
        F.sum(F.when(F.col("incident_id").isNull(), F.col("n"))).alias("n_false"))
    out = steps.join(alerts, "step", "left").join(caught, "step", "left")
    # One row per threshold, so one partition holds them all.
    out = out.withColumn("n_incidents", F.max("n_caught").over(Window.partitionBy())).filter("step > 0")
    return out.select("threshold", *[
        c if c == "mean_delay" else F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("n_incidents", "n_caught", "mean_delay", "n_alerts", "n_false")])


def episodes(parts: DataFrame, cols: Sequence[str], intercept: float, least: float = 0.5, gap_minutes: int = 15) -> DataFrame:
    """Runs of minutes that score ``least`` or more, each at most ``gap_minutes`` after the one before.

    ``parts`` holds what each metric of ``cols`` adds to a minute's score.  Each run has its first and last
    minute, their number, and the time, score and strongest metric of its peak (the earliest one).
    """
    total = sum((F.col(c) for c in cols), F.lit(0.0))
    highest = F.greatest(*cols)
    top = F.coalesce(*[F.when(F.col(c) == highest, F.lit(c)) for c in cols])
    scored = parts.select("entity", "minute", total.alias("total"), top.alias("top"), logistic(total + F.lit(intercept)).alias("score"))
    # Minutes are whole, so half a minute more lets the longest gap still join two alerts.
    run = F.session_window("minute", f"{60 * gap_minutes + 30} seconds")
    found = scored.filter(F.col("score") >= least).groupBy("entity", run).agg(
        F.min("minute").alias("started_at"), F.max("minute").alias("ended_at"), F.count(F.lit(1)).alias("n_alerts"),
        F.max_by(F.struct("minute", "score", "top"), F.struct("total", -F.unix_micros("minute"))).alias("peak"))
    return found.select("entity", "started_at", "ended_at", "n_alerts", F.col("peak.minute").alias("peak_at"),
                        F.col("peak.score").alias("peak_score"), F.col("peak.top").alias("top_metric"))
