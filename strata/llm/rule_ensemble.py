"""Quality classifier made of rules: short conjunctions of thresholds with lasso weights.

A random forest over text statistics proposes rules, one for each path from a
root. A logistic regression with an L1 penalty keeps the few that matter. The
result is an ordinary column expression, so scoring any number of documents is a
projection without Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import text_columns as T
from strata.llm.storage import stored

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, threshold), all of which hold


def with_statistics(docs: DataFrame, text: Column) -> tuple[DataFrame, list[str]]:
    """Add the statistics of ``text`` that rules can use; returns their column names too."""
    full = F.coalesce(text, F.lit(""))
    base = docs.withColumn("_text", full).withColumn("_words", T.words(full))
    size = F.greatest(F.size("_words"), F.lit(1))
    chars = F.greatest(F.length("_text"), F.lit(1))
    marks = {"upper": r"\p{Lu}", "symbols": r"[#*$%&|<>{}=_\\]", "stops": r"[.,;:]", "calls": r"[!?]", "digits": r"[0-9]"}
    statistics = {
        "words": F.size("_words"),
        "word_length": F.length(F.array_join("_words", "")) / size,
        "distinct_words": F.size(F.array_distinct("_words")) / size,
        "stutters": T.stutters(F.col("_words")) / size,
        "repeated_lines": T.let(T.lines(F.col("_text")), lambda x: T.repeats(x) / F.greatest(F.size(x), F.lit(1))),
        "words_per_line": size / F.greatest(F.size(T.lines(F.col("_text"))), F.lit(1)),
        **{name: T.matches(F.col("_text"), pattern) / chars for name, pattern in marks.items()},
    }
    named = {f"_{k}_stat": v.cast("double") for k, v in statistics.items()}
    return base.withColumns(named).drop("_text", "_words"), list(named)


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, (F.col(c) > t if above else F.col(c) <= t for c, above, t in rule))


def _paths(node, names: list[str], rule: Rule = ()) -> set[Rule]:
    """Every path below a node of a fitted tree."""
    own = {tuple(sorted(rule))} if rule else set()
    if node.subtreeDepth() == 0:
        return own
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    below = _paths(node.leftChild(), names, (*rule, (name, False, threshold)))
    above = _paths(node.rightChild(), names, (*rule, (name, True, threshold)))
    return below | above | own


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of the positive label."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Expression over the columns of :func:`with_statistics`."""
        parts = [F.when(_holds(rule), F.lit(w)).otherwise(0.0) for rule, w in self.weights]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.intercept))))


def lasso_step(weights: np.ndarray, slope: np.ndarray, curve: np.ndarray, penalty: float, sweeps: int = 200) -> np.ndarray:
    """Weights that minimise the quadratic model of the loss around ``weights`` plus the L1 penalty; the first has none."""
    new, slope, size = weights.copy(), slope.copy(), curve.diagonal() + 1e-6
    for _ in range(sweeps):
        moved = 0.0
        for k in range(len(new)):
            aim = new[k] - slope[k] / size[k]
            value = aim if k == 0 else math.copysign(max(abs(aim) - penalty / size[k], 0.0), aim)
            if step := value - new[k]:
                slope += step * curve[k]
                new[k], moved = value, max(moved, abs(step))
        if moved < 1e-6:
            break
    return new


def fit_lasso(rows: DataFrame, size: int, penalty: float, passes: int = 40) -> np.ndarray:
    """Logistic regression with an L1 penalty on columns x (``size`` doubles) and label; returns the intercept, then the weights.

    Each pass sums the loss, its slope and its curvature in the tasks, so few passes
    are needed and only a matrix of ``size`` squared comes back from each task. A step
    that makes the loss larger is halved.
    """

    def sums(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 3, size + 1))  # curvature, slope, then loss and number of rows
            for batch in batches:
                x = batch.column(0).flatten().to_numpy().reshape(-1, size)
                x, y = np.hstack([np.ones((len(x), 1)), x]), batch.column(1).to_numpy()
                z = x @ weights
                p = 1 / (1 + np.exp(-z))
                total[: size + 1] += x.T @ (x * (p * (1 - p))[:, None])
                total[size + 1] += x.T @ (p - y)
                total[size + 2, :2] += np.logaddexp(0, z).sum() - y @ z, len(y)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = rows.select("x", "label").mapInArrow(add, "part binary").collect()  # one small matrix per task
        return sum(np.frombuffer(r.part).reshape(-1, size + 1) for r in parts)

    old = weights = np.zeros(size + 1)
    least = math.inf
    for _ in range(passes):
        total = sums(weights)
        loss, n = total[-1, :2]
        value = loss / n + penalty * np.abs(weights[1:]).sum()
        if value > least + 1e-9:
            weights = (weights + old) / 2
        elif least - value < 1e-6:
            break
        else:
            old, least = weights, value
            weights = lasso_step(weights, total[-2] / n, total[:-2] / n, penalty)
    return old


def fit(
    labelled: DataFrame, text_col: str = "text", label_col: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002
) -> RuleEnsemble:
    """Fit on rows of text and a 0/1 label. Rows with a NULL label are left out.

    With no rows, or one label only, the score is that label's share (0.5 for no rows).
    """
    own = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    table, names = with_statistics(own, F.col("text"))
    table = stored(table.drop("text"), "statistics")
    n, share = table.agg(F.count("*"), F.avg("label")).first()
    if not n or share in (0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -9.0, 1.0: 9.0}[share], ())
    vectors = table.withColumn("features", array_to_vector(F.array(*names)))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=1).fit(vectors)
    rules = sorted(set().union(*(_paths(t._java_obj.rootNode(), names) for t in forest.trees)))
    if not rules:
        return RuleEnsemble(math.log(share / (1 - share)), ())
    held = stored(table.select(F.array(*(_holds(r).cast("double") for r in rules)).alias("x"), "label"), "rules")
    intercept, *found = fit_lasso(held, len(rules), penalty).tolist()
    return RuleEnsemble(intercept, tuple((r, w) for r, w in zip(rules, found) if w))


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add score (0 to 1) and predicted (1 if score >= threshold) to every row; columns of those names are replaced.

    NULL and empty texts are scored like any other, from their statistics.
    """
    table, names = with_statistics(docs.drop("score", "predicted"), F.col(text_col))
    scored = table.withColumn("score", model.score()).drop(*names)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
