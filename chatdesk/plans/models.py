"""Risk models over the mart and the order table, trained with Spark ML.

Features are hashed (`FeatureHasher`), so no vocabulary is gathered on the
driver, and the model is a distributed logistic regression.  Rows are split
for training and held-out evaluation by a hash of their key, so the split is
repeatable and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelSpec:
    """What to learn: the label column, the features and the row key."""

    key: Sequence[str]
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    score_name: str
    holdout_one_in: int = 5
    seed: int = 7


def held_out(spec: ModelSpec) -> Column:
    """Rows kept out of training, by a hash of the key."""
    return F.pmod(F.xxhash64(*spec.key, F.lit(spec.seed)), F.lit(spec.holdout_one_in)) == 0


def _pipeline(spec: ModelSpec) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=[*spec.numeric, *spec.categorical],
        categoricalCols=list(spec.categorical),
        outputCol="_features",
        numFeatures=1 << 14,
    )
    lr = LogisticRegression(featuresCol="_features", labelCol=spec.label, maxIter=60, regParam=0.01,
                            probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    return Pipeline(stages=[hasher, lr])


@dataclass(frozen=True)
class Fitted:
    model: PipelineModel
    spec: ModelSpec

    def score(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(rows)
        return out.withColumn(self.spec.score_name, vector_to_array("_prob")[1]).drop(
            "_features", "_prob", "_raw", "_pred"
        )

    def holdout_auc(self, labelled: DataFrame) -> float:
        test = self.model.transform(labelled.where(held_out(self.spec)))
        return BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol=self.spec.label).evaluate(test)


def fit(labelled: DataFrame, spec: ModelSpec) -> Fitted:
    """Train on labelled rows outside the held-out share."""
    train = labelled.where(~held_out(spec))
    numeric_ok = train.select(*spec.key, spec.label, *spec.categorical, *[F.col(c).cast("double").alias(c) for c in spec.numeric])
    return Fitted(_pipeline(spec).fit(numeric_ok), spec)


def prepare(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Numeric features as doubles (NULL stays missing), categorical as text."""
    return df.select(
        *spec.key,
        *([spec.label] if spec.label in df.columns else []),
        *[F.col(c).cast("double").alias(c) for c in spec.numeric],
        *[F.col(c).cast("string").alias(c) for c in spec.categorical],
    )
