"""Boosted trees with calibrated probabilities, as column expressions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 12
DEPTH = 3
# Part of the rows, by hash of their fold column, that calibrate and do not train.
CALIBRATION_SHARE = 0.3
MAX_STEPS = 40


class BoostedScore:
    """Trees fitted on some labelled rows and calibrated by isotonic regression on others."""

    def __init__(self, rows: DataFrame, features: list[str], label: str, fold: Column):
        """``rows`` must be a bounded sample with numeric ``features`` and a 0/1 ``label``."""
        self.features = features
        held = F.pmod(F.xxhash64(fold, F.lit("calibration")), F.lit(1000)) < int(1000 * CALIBRATION_SHARE)
        rows = rows.select(*features, F.col(label).cast("double").alias("label"), held.alias("held")).repartition(8).cache()
        counts = {(r[0], r[1]): r[2] for r in rows.groupBy("held", "label").count().collect()}
        total, ones = sum(counts.values()), counts.get((True, 1.0), 0) + counts.get((False, 1.0), 0)
        self.trees, self.steps = [], [(0.0, (ones + 1) / (total + 2))]
        if counts.get((False, 0.0)) and counts.get((False, 1.0)):
            packed = VectorAssembler(inputCols=features, outputCol="packed").transform(rows.where("not held"))
            model = GBTClassifier(featuresCol="packed", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(packed)
            self.trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
            if counts.get((True, 0.0)) and counts.get((True, 1.0)):
                scored = rows.where("held").select("label", self.margin().alias("margin"))
                fitted = IsotonicRegression(featuresCol="margin", labelCol="label").fit(scored)
                self.steps = list(zip(fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()))
            else:
                self.steps = [(m / 10, 1 / (1 + 2.718281828 ** (-m / 5))) for m in range(-30, 31)]
        rows.unpersist()
        # A few points of the calibration curve are enough, and keep the expression short.
        self.steps = self.steps[:-1:1 + len(self.steps) // MAX_STEPS] + self.steps[-1:]

    def margin(self, values: dict[str, Column] | None = None) -> Column:
        """Weighted sum of the trees; ``values`` replaces the feature columns, as inside a lambda."""
        columns = [F.col(f) if values is None else values[f] for f in self.features]

        def leaf_or_split(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(columns[split.featureIndex()] <= split.threshold(), leaf_or_split(node.leftChild())).otherwise(
                leaf_or_split(node.rightChild()))

        return reduce(add, [leaf_or_split(tree) * weight for weight, tree in self.trees], F.lit(0.0))

    def margin_for(self, probability: float) -> float:
        """The least margin whose calibrated probability reaches ``probability``; infinite if none does."""
        return min((x for x, y in self.steps if y >= probability), default=float("inf"))

    def probability(self, margin: Column) -> Column:
        """The calibrated probability of label 1, linear between the steps of the fit."""
        below = F.lit(self.steps[0][1])
        for (x0, y0), (x1, y1) in zip(self.steps, self.steps[1:]):
            here = F.lit(y0) + (margin - x0) * ((y1 - y0) / (x1 - x0)) if x1 > x0 and y1 != y0 else F.lit(y1)
            below = F.when(margin > x0, F.when(margin >= x1, F.lit(y1)).otherwise(here)).otherwise(below)
        return below
