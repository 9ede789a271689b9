"""Document quality: fixed rules, then an isolation forest over what the rules measure.

The forest isolates a document by random splits on its measures; documents that few splits set
apart are unusual. It learns from documents labelled good, so "unusual" means unlike those. How
unusual a document may be is read off all labelled documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
TREES = 100
TREE_ROWS = 256
#: Share of documents labelled good that the forest may reject.
MAX_GOOD_LOSS = 0.005
SCORE_STEPS = 1000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the forest sees. Shares that also vary widely among good documents, such as those of capitals,
# digits or repeated lines, only blur it.
_SHARES = ["symbol_share", "mark_share"]
MEASURES = ", ".join([f"{c} long" for c in _COUNTS] + [f"{c} double" for c in _SHARES])
_SPACE = " \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def repeated_words(words: list) -> int:
    """Number of words within windows of five words that the text has twice or more."""
    grams = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(grams)) == len(grams):
        return 0
    first: dict = {}
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i, gram in enumerate(grams):
        j = first.setdefault(gram, i)
        if j != i:
            for k in (i, j):
                covered[k] += 1
                covered[k + WINDOW if k + WINDOW <= len(words) else len(words)] -= 1
    return int((np.cumsum(covered)[:-1] > 0).sum())


def measure(text: str | None) -> tuple:
    """The five counts and two shares of one text; all zero for a null or blank one."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    without = lambda chars: len(data) - len(data.translate(None, chars))
    chars = len(text) - without(_SPACE.encode())
    symbols = without(_SYMBOLS)
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    shares = (symbols / chars, without(_MARKS) / chars) if words else (0.0, 0.0)
    return (len(words), chars, symbols, dup_lines, repeats, *shares)


def measures(text: str, forest: list | None = None) -> Column:
    """Column of the measures of the texts in a column, a struct of MEASURES and, given a forest, of `anomaly`."""

    @F.pandas_udf(MEASURES if forest is None else f"{MEASURES}, anomaly double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([measure(t) for t in texts], columns=_COUNTS + _SHARES)
        if forest is not None:
            found["anomaly"] = anomaly_scores(forest, found[_SHARES].to_numpy(float)) if forest else 0.0
        return found

    return of_texts(F.col(text))


def expected_path(n: float) -> float:
    """Mean depth at which a random search tree of n rows ends."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0) -> list:
    """Isolation trees as arrays: feature (-1 at a leaf), cut, left child, right child, path length."""
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(2, min(tree_rows, len(rows))))))
    forest = []
    for _ in range(trees):
        nodes: list = []

        def grow(part: np.ndarray, level: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, 0, 0, level + expected_path(len(part))])
            low, high = part.min(axis=0), part.max(axis=0)
            open_features = np.flatnonzero(high > low)
            if level < depth and len(part) > 1 and len(open_features):
                feature = int(rng.choice(open_features))
                cut = rng.uniform(low[feature], high[feature])
                left = part[:, feature] <= cut
                nodes[at][:2] = feature, cut
                nodes[at][2] = grow(part[left], level + 1)
                nodes[at][3] = grow(part[~left], level + 1) if not left.all() else nodes[at][2]
            return at

        grow(rows[rng.choice(len(rows), min(tree_rows, len(rows)), replace=False)], 0)
        forest.append(tuple(np.array(x) for x in zip(*nodes)))
    return forest


def anomaly_scores(forest: list, rows: np.ndarray, tree_rows: int = TREE_ROWS) -> np.ndarray:
    """From 0 (ordinary) to 1 (isolated at once), by the mean path length over all trees."""
    total = np.zeros(len(rows))
    each = np.arange(len(rows))
    for feature, cut, left, right, length in forest:
        at = np.zeros(len(rows), dtype=np.int64)
        while (inner := feature[at] >= 0).any():
            goes_left = rows[each, np.maximum(feature[at], 0)] <= cut[at]
            at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
        total += length[at]
    return 2.0 ** (-total / len(forest) / max(expected_path(tree_rows), 1e-9))


def _shares(of: str) -> Column:
    return F.array(*(F.col(f"{of}.{c}") for c in _SHARES))


def anomaly(forest: list, of: str) -> Column:
    """Column of anomaly scores for a column of measures."""

    @F.pandas_udf("double")
    def of_rows(rows: pd.Series) -> pd.Series:
        return pd.Series(anomaly_scores(forest, np.array(rows.tolist(), dtype=float).reshape(len(rows), -1)))

    return of_rows(_shares(of))


def base_failed(of: str) -> Column:
    """True for texts under ten words and those with over a fifth of their words in repeated windows."""
    words, repeats = F.col(f"{of}.n_words"), F.col(f"{of}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def fit_judge(measured: DataFrame, labels: DataFrame, max_good_loss: float = MAX_GOOD_LOSS,
              fit_rows: int = TREES * TREE_ROWS) -> tuple[list, int]:
    """The forest, and the score step from which on documents are rejected.

    `measured` has `doc_id` and `measures`; `labels` has `doc_id` and `quality` (1 good, 0 bad). The
    forest is fitted on at most `fit_rows` documents labelled good, spread by a hash of their id.
    The limit comes from all labelled documents: the one that tells bad from good best while
    rejecting at most `max_good_loss` of the good. Without labels of both kinds nothing is rejected.
    """
    known = (measured.filter(~base_failed("measures"))
             .join(labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
             .select("doc_id", "quality", "measures"))
    sample = (known.filter("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
              .select(_shares("measures").alias("shares")).collect())
    if not sample:
        return [], SCORE_STEPS + 1
    forest = grow_forest(np.array([r.shares for r in sample], dtype=float))
    steps = (known.withColumn("step", F.floor(anomaly(forest, "measures") * SCORE_STEPS).cast("int"))
             .groupBy("step").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect())
    return forest, score_limit([(r.step, r.good, r.bad) for r in steps], max_good_loss)


def judge(measured: DataFrame, forest: list, limit: int) -> DataFrame:
    """Add `base_failed boolean, anomaly double, kept boolean` to rows with `measures`."""
    judged = measured.withColumns({"base_failed": base_failed("measures"), "anomaly": anomaly(forest, "measures") if forest else F.lit(0.0)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.floor(F.col("anomaly") * SCORE_STEPS) < limit))


def score_limit(steps: list[tuple[int, int, int]], max_good_loss: float) -> int:
    """The score step from which on documents are rejected."""
    good, bad = sum(g for _, g, _ in steps), sum(b for _, _, b in steps)
    best, limit, lost, caught = 0.0, SCORE_STEPS + 1, 0, 0
    for step, g, b in sorted(steps, reverse=True):
        lost, caught = lost + g, caught + b
        if lost > max_good_loss * good:
            break
        if bad and caught / bad - lost / max(good, 1) > best:
            best, limit = caught / bad - lost / max(good, 1), step
    return limit


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every document: `doc_id, measures, base_failed, anomaly, kept`.

    `docs` has `doc_id` and `text`. Null and empty texts have no words and fail the base rules.
    """
    measured = stage(docs.select("doc_id", measures("text").alias("measures")), "measures")
    return judge(measured, *fit_judge(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the base rules nor the forest reject, with the columns of `docs`.

    Texts are measured twice, once to fit and once to judge, which costs less than a copy of all.
    """
    measured = stage(docs.select("doc_id", measures("text").alias("measures")), "measures")
    forest, limit = fit_judge(measured, labels)
    rows = docs.select(F.struct("*").alias("row"), measures("text", forest).alias("measures"))
    return rows.filter(~base_failed("measures") & (F.floor(F.col("measures.anomaly") * SCORE_STEPS) < limit)).select("row.*")
