"""Linear regression without intercept: gradient descent and least squares.

For y ~ w.x the full-batch gradient mean((w.x - y) x) equals M w - b with
M = mean(x x^T) and b = mean(x y). One aggregation over the data yields M and b
(d^2 + d sums for d features), after which every descent step, and the exact
least-squares solve, is arithmetic on a d x d system. This replaces one pass over
the data per descent step with a single pass, whatever the step count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Means of x_i x_j and x_i y over the training rows, and the row count."""

    n: int
    xx: tuple[tuple[float, ...], ...]
    xy: tuple[float, ...]

    @property
    def dim(self) -> int:
        return len(self.xy)


def feature_moments(df: DataFrame, label: str = "label", features: str = "features", dim: int = 2) -> Moments:
    """Compute the moments in one distributed aggregation (partial sums per task)."""
    x = [F.col(features)[i] for i in range(dim)]
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dim):
        for j in range(i, dim):
            aggs.append(F.avg(x[i] * x[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.avg(x[i] * y).alias(f"xy_{i}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        return Moments(0, tuple(tuple(0.0 for _ in range(dim)) for _ in range(dim)), tuple(0.0 for _ in range(dim)))
    xx = [[0.0] * dim for _ in range(dim)]
    for i in range(dim):
        for j in range(i, dim):
            xx[i][j] = xx[j][i] = float(row[f"xx_{i}_{j}"])
    return Moments(n, tuple(tuple(r) for r in xx), tuple(float(row[f"xy_{i}"]) for i in range(dim)))


@dataclass(frozen=True)
class LinearModel:
    """y = w.x + intercept, with how it was fitted."""

    weights: tuple[float, ...] | None
    intercept: float = 0.0
    n_steps: int | None = None
    solver: str = "gd"

    def predict(self, features: str = "features") -> Column:
        """The prediction as a column expression (NULL when the weights are undefined)."""
        if self.weights is None:
            return F.lit(None).cast("double")
        terms = [F.col(features)[i] * F.lit(float(w)) for i, w in enumerate(self.weights)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total + F.lit(float(self.intercept))

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Write the model as a one-row Parquet table; fails if `path` exists unless `overwrite`."""
        row = [(list(self.weights) if self.weights is not None else None, float(self.intercept),
                self.n_steps, self.solver)]
        frame = spark.createDataFrame(row, "weights array<double>, intercept double, n_steps int, solver string")
        frame.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        r = spark.read.parquet(path).first()
        weights = tuple(r["weights"]) if r["weights"] is not None else None
        return LinearModel(weights, r["intercept"], r["n_steps"], r["solver"])


def gradient_descent(m: Moments, step: float = 1e-8, max_steps: int = 100, tol: float = 1e-3) -> LinearModel:
    """Full-batch descent from w = 0 without intercept or penalty.

    Step t sets w <- w - (step / sqrt(t)) * (M w - b). From step 2 on it stops once
    the change's norm is below tol * max(norm of the new w, 1).
    """
    d = m.dim
    w = [0.0] * d
    taken = 0
    for t in range(1, max_steps + 1):
        grad = [sum(m.xx[i][j] * w[j] for j in range(d)) - m.xy[i] for i in range(d)]
        rate = step / math.sqrt(t)
        new = [w[i] - rate * grad[i] for i in range(d)]
        change = math.sqrt(sum((new[i] - w[i]) ** 2 for i in range(d)))
        w, taken = new, t
        if t >= 2 and change < tol * max(math.sqrt(sum(v * v for v in new)), 1.0):
            break
    return LinearModel(tuple(w), 0.0, taken, "gd")


def least_squares(m: Moments, rcond: float = 1e-12) -> LinearModel:
    """Solve the normal equations M w = b; undefined weights when M is singular."""
    import numpy as np

    if m.n == 0:
        return LinearModel(None, 0.0, None, "ols")
    xx = np.array(m.xx, dtype=float)
    xy = np.array(m.xy, dtype=float)
    # With every feature scaled to length one, the test doesn't depend on the features' units.
    size = np.sqrt(np.diag(xx))
    if (size == 0).any() or abs(np.linalg.det(xx / np.outer(size, size))) <= rcond:
        return LinearModel(None, 0.0, None, "ols")
    return LinearModel(tuple(float(v) for v in np.linalg.solve(xx / np.outer(size, size), xy / size) / size), 0.0, None, "ols")


def squared_error(label: Column | str, prediction: Column | str) -> Column:
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.pow(lab - pred, 2)


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, the number of scored rows, and mse, their mean squared error."""
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(squared_error(label, prediction)).alias("mse"))


def fold_fits(rows: DataFrame, fold: Column, label: str = "label", features: str = "features", dim: int = 2) -> list[tuple]:
    """Least squares for each fold on the rows of all others, tested on its own: `(fold, n_train, n_test, weights, mse)`.

    One aggregation gives the sums of each fold. Those to train on are the totals less the fold's own, and the squared
    error follows from sums too, so rows are read once however many folds there are.
    """
    x, y = [F.col(features)[i] for i in range(dim)], F.col(label)
    pairs = {f"xx_{i}_{j}": x[i] * x[j] for i in range(dim) for j in range(i, dim)} | {f"xy_{i}": x[i] * y for i in range(dim)} | {"yy": y * y}
    sums = rows.groupBy(fold.alias("fold")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in pairs.items()]).collect()
    total = {name: math.fsum(r[name] for r in sums) for name in ["n", *pairs]}

    def moments(of: dict) -> Moments:
        n = max(of["n"], 1)
        return Moments(int(of["n"]), tuple(tuple(of[f"xx_{min(i, j)}_{max(i, j)}"] / n for j in range(dim)) for i in range(dim)),
                       tuple(of[f"xy_{i}"] / n for i in range(dim)))

    found = []
    for own in sorted(sums, key=lambda r: r["fold"]):
        others = moments({name: total[name] - own[name] for name in total})
        weights, tested, mse = least_squares(others).weights, moments(own.asDict()), None
        if weights:
            fitted = sum(weights[i] * weights[j] * tested.xx[i][j] for i in range(dim) for j in range(dim))
            mse = max(0.0, own["yy"] / own["n"] - 2 * sum(w * b for w, b in zip(weights, tested.xy)) + fitted)
        found.append((own["fold"], others.n, tested.n, weights, mse))
    return found
