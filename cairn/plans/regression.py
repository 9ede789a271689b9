"""Regression jobs: parse 'label,x1 x2' lines, fit y = w1*x1 + w2*x2 without intercept,
score, evaluate, persist and reload.

The descent solver follows full-batch gradient descent from w = 0 with step/sqrt(t)
step sizes; least squares is the exact alternative. Both need one pass over the
data for the moment sums (see `cairn.operators.regression`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.regression import (LinearModel, evaluate, feature_moments, fold_fits, gradient_descent,
                                        least_squares)
from cairn.operators.sinks import dated_sink, quarantine_sink
from cairn.plans.tasks import valid_vector_points
from cairn.session import run_dir
from cairn.sources.lines import labeled_points
from cairn.sources.tables import read_table

# Descent settings the regression jobs are defined with: step 1e-8, at most 100 steps.
GD_STEP = 1e-8
GD_MAX_STEPS = 100


def parsed_regression_lines(spark: SparkSession, base: str) -> DataFrame:
    return labeled_points(read_table(spark, base, "regression_lines"))


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Valid lines as line_id, label, features."""
    return parsed_regression_lines(spark, base).filter("valid").select("line_id", "label", "features")


def fit_descent(rows: DataFrame, step: float = GD_STEP, max_steps: int = GD_MAX_STEPS) -> LinearModel:
    return gradient_descent(feature_moments(rows), step, max_steps)


def scored(rows: DataFrame, model: LinearModel) -> DataFrame:
    return rows.withColumn("prediction", model.predict("features"))


_DUCK_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DUCK_NUMBER = ("CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                "AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")
_DUCK_REGRESSION = """
  SELECT line_id, value, len(parts) AS np,
         """ + _DUCK_NUMBER.format(x=_DUCK_TRIM.format(x="parts[1]")) + """ AS label,
         list_transform(string_split(""" + _DUCK_TRIM.format(x="parts[2]") + """, ' '),
                        lambda p: """ + _DUCK_NUMBER.format(x="p") + """) AS xs
  FROM (SELECT line_id, value, string_split(value, ',') AS parts FROM regression_lines)
"""
_DUCK_VALID = ("SELECT line_id, label, xs[1] AS x1, xs[2] AS x2 FROM (" + _DUCK_REGRESSION + ") "
               "WHERE np = 2 AND label IS NOT NULL AND len(xs) = 2 AND xs[1] IS NOT NULL AND xs[2] IS NOT NULL")


def regression_line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be parsed into a label and two features, with the reason."""
    return parsed_regression_lines(spark, base).filter(~F.col("valid")).select("line_id", "value", "reason")


REGRESSION_LINE_QUARANTINE_SQL = """
SELECT line_id, value, reason FROM (
  SELECT line_id, value,
         CASE WHEN np = 1 THEN 'no_comma' WHEN np > 2 THEN 'extra_comma' WHEN label IS NULL THEN 'bad_label'
              WHEN len(xs) <> 2 OR xs[1] IS NULL OR xs[2] IS NULL THEN 'bad_features' END AS reason
  FROM (""" + _DUCK_REGRESSION + """)
) WHERE reason IS NOT NULL
"""


def regression_training_job(spark: SparkSession, base: str, step: float = GD_STEP, max_steps: int = GD_MAX_STEPS,
                            results_base: str | None = None, model_path: str | None = None,
                            run_date: dt.date | None = None, report: bool = True) -> DataFrame:
    """Fit by gradient descent, write '(label,prediction)' lines under base/yyyy-MM-dd/results,
    report count, MSE, weights and intercept, save the model and load it back.

    Returns one row per valid line: line_id, label, prediction.
    """
    work = run_dir(spark, "regression-training")
    quarantine_sink(regression_line_quarantine(spark, base), f"{work}/quarantine")
    rows = training_rows(spark, base)
    model = fit_descent(rows, step, max_steps)
    out = scored(rows, model)
    line = F.format_string("(%s,%s)", F.col("label").cast("string"), F.col("prediction").cast("string"))
    dated_sink(out, results_base or f"{work}/results", line, run_date)
    model_path = model_path or f"{work}/model"
    model.save(spark, model_path)
    reloaded = LinearModel.load(spark, model_path)
    if report:
        stats = evaluate(out).first()
        print("weights:", model.weights, "intercept:", model.intercept, "steps:", model.n_steps)
        print("samples:", stats["n"], "mean squared error:", stats["mse"])
        print("reloaded:", reloaded)
    return out.select("line_id", "label", "prediction")


def regression_weights(spark: SparkSession, base: str, step: float = GD_STEP,
                       max_steps: int = GD_MAX_STEPS) -> DataFrame:
    """Fitted weights and the (always zero) intercept, with the number of descent steps."""
    model = fit_descent(training_rows(spark, base), step, max_steps)
    rows = [("w1", model.weights[0], model.n_steps), ("w2", model.weights[1], model.n_steps),
            ("intercept", float(model.intercept), model.n_steps)]
    return spark.createDataFrame(rows, "term string, weight double, n_steps int")


def regression_mse(spark: SparkSession, base: str, step: float = GD_STEP, max_steps: int = GD_MAX_STEPS) -> DataFrame:
    """Number of training samples and the mean squared error of the descent fit on them."""
    rows = training_rows(spark, base)
    return evaluate(scored(rows, fit_descent(rows, step, max_steps)))


def regression_ols_weights(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares weights (NULL when singular), sample count and MSE on the samples."""
    rows = training_rows(spark, base)
    model = least_squares(feature_moments(rows))
    stats = evaluate(scored(rows, model))
    w = model.weights or (None, None)
    return stats.select(F.lit(w[0]).cast("double").alias("w1"), F.lit(w[1]).cast("double").alias("w2"), "n", "mse")


REGRESSION_OLS_WEIGHTS_SQL = """
WITH v AS (""" + _DUCK_VALID + """),
m AS (SELECT count(*) AS n, avg(x1 * x1) AS a, avg(x1 * x2) AS b, avg(x2 * x2) AS c,
             avg(x1 * label) AS p, avg(x2 * label) AS q FROM v),
w AS (SELECT n, (c * p - b * q) / (a * c - b * b) AS w1, (a * q - b * p) / (a * c - b * b) AS w2 FROM m)
SELECT w1, w2, n, (SELECT avg(power(label - (w1 * x1 + w2 * x2), 2)) FROM v) AS mse FROM w
"""


def regression_model_reload(spark: SparkSession, base: str, model_path: str | None = None,
                            overwrite: bool = True, step: float = GD_STEP,
                            max_steps: int = GD_MAX_STEPS) -> DataFrame:
    """Save the fitted model, load it back and score every training line with both."""
    rows = training_rows(spark, base)
    model = fit_descent(rows, step, max_steps)
    path = model_path or f"{run_dir(spark, 'regression-model')}/model"
    model.save(spark, path, overwrite=overwrite)
    loaded = LinearModel.load(spark, path)
    return rows.select("line_id", model.predict("features").alias("prediction"),
                       loaded.predict("features").alias("reloaded_prediction"))


def regression_score_job(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Score unlabelled points with the saved regression model: line_id, x1, x2, prediction.

    Without `model_path` the training job runs first and its saved model is used.
    """
    if model_path is None:
        model_path = f"{run_dir(spark, 'regression-score')}/model"
        regression_training_job(spark, base, model_path=model_path, report=False)
    w1, w2 = LinearModel.load(spark, model_path).weights
    points = valid_vector_points(read_table(spark, base, "vector_lines")).select("line_id", F.col("lat").alias("x1"), F.col("lng").alias("x2"))
    return points.withColumn("prediction", F.col("x1") * w1 + F.col("x2") * w2)


def regression_cross_validation_job(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """How well least squares predicts lines it was not fitted on: one row per fold, line_id modulo `k`.

    Weights and error are NULL where the other folds leave the system singular.
    """
    folds = fold_fits(training_rows(spark, base), F.pmod("line_id", F.lit(k)).cast("int"))
    rows = [(fold, n_train, n_test, *(weights or (None, None)), mse) for fold, n_train, n_test, weights, mse in folds]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, w1 double, w2 double, mse double")


REGRESSION_CROSS_VALIDATION_SQL = """
WITH v AS (SELECT *, CAST(line_id % 5 AS INTEGER) AS fold FROM (""" + _DUCK_VALID + """)),
m AS (SELECT f.fold, count(*) AS n_train, avg(x1 * x1) AS a, avg(x1 * x2) AS b, avg(x2 * x2) AS c,
             avg(x1 * label) AS p, avg(x2 * label) AS q FROM (SELECT DISTINCT fold FROM v) f JOIN v ON v.fold <> f.fold GROUP BY f.fold),
w AS (SELECT fold, n_train, (c * p - b * q) / (a * c - b * b) AS w1, (a * q - b * p) / (a * c - b * b) AS w2 FROM m)
SELECT fold, n_train, count(*) AS n_test, w1, w2, avg(power(label - (w1 * x1 + w2 * x2), 2)) AS mse
FROM w JOIN v USING (fold) GROUP BY ALL
"""


#: Shares of the lines below which the residual quantiles lie.
RESIDUAL_SHARES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def regression_residual_quantiles(spark: SparkSession, base: str, shares: tuple[float, ...] = RESIDUAL_SHARES) -> DataFrame:
    """Where the two-feature model misses: quantiles of label minus prediction, for the descent fit and for least squares.

    One row per model and share `q`, with the number of lines. Both models are fitted from one aggregation and measured in another. Each
    quantile is the residual of some line whose rank is off by at most a thousandth of all lines; NULL if least squares has no solution.
    """
    rows = training_rows(spark, base)
    moments = feature_moments(rows)
    models = {"descent": gradient_descent(moments, GD_STEP, GD_MAX_STEPS), "ols": least_squares(moments)}
    found = rows.agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(F.col("label") - m.predict("features"), list(shares), 10_000).alias(name) for name, m in models.items()])
    each = [F.struct(F.lit(name).alias("model"), F.lit(float(q)).alias("q"), F.get(name, F.lit(i)).alias("residual"))
            for name in models for i, q in enumerate(shares)]
    return found.filter("n > 0").select("n", F.explode(F.array(*each)).alias("r")).select("r.model", "r.q", "n", "r.residual")
