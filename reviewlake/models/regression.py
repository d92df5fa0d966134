"""Ridge regression on named features, with a residual correction for each supplier.

Features are hashed into a fixed number of buckets (Weinberger et al., 2009), so no vocabulary is
truncated or collected, and L-BFGS fits the weights. Supplier cardinality can grow with the data,
so the corrections are joined from a table rather than held as coefficients in every task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import union_by_name
from reviewlake.runtime import cached
from reviewlake.sources.files import Journal
from reviewlake.sources.lake import Lake


@dataclass(frozen=True)
class Regression:
    """Regression model for one target. ``features`` returns an array column of feature names.

    ``default`` is predicted when the training set is empty. ``ridge`` and ``shrinkage`` are the
    regularization strengths for a feature and a ``group``, expressed as pseudo-counts of rows.
    """

    name: str
    features: Callable[[], Column]
    default: float
    group: str | None = None
    slots: int = 2**16
    ridge: float = 10.0
    shrinkage: float = 3.0

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_names", F.array_distinct(F.array_compact(self.features()))
        )

    def _versions(self, lake: Lake) -> Journal:
        return Journal(lake.spark, lake.path("models", f"{self.name}/_journal"))

    def train(self, lake: Lake, df: DataFrame, label: Column) -> None:
        """Fit the model on ``df`` to predict ``label`` and save it to the lake."""
        group_cols = [self.group] if self.group else []
        examples = self._with_features(df).select(
            "_names", label.alias("label"), *group_cols
        )
        if not (num_rows := df.count()):
            placeholder = lake.spark.range(1).selectExpr(
                "array('') AS _names", f"{self.default}D AS label"
            )
            examples = union_by_name(examples, placeholder)
            num_rows = 1
        regression = LinearRegression(
            featuresCol="_vector",
            predictionCol="_linear",
            regParam=self.ridge / num_rows,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        vectorizer = HashingTF(
            numFeatures=self.slots, inputCol="_names", outputCol="_vector"
        )
        with cached(vectorizer.transform(examples).drop("_names")) as vectors:
            model = regression.fit(vectors)
            model_dir = f"{self.name}/linear-{uuid.uuid4().hex[:12]}"
            PipelineModel([vectorizer, model]).save(lake.path("models", model_dir))
            if self.group:
                correction = F.expr(
                    f"sum(label - _linear) / (count(*) + {self.shrinkage}D)"
                )
                by_group = (
                    model.transform(vectors)
                    .dropna(subset=group_cols)
                    .groupBy(self.group)
                )
                corrections = lake.table("models", f"{self.name}/corrections")
                corrections.replace(by_group.agg(correction.alias("_correction")))
        self._versions(lake).append({"folder": model_dir})

    def predict(self, lake: Lake, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction. Unseen features and groups contribute nothing."""
        model = PipelineModel.load(
            lake.path("models", self._versions(lake).latest()["folder"])
        )
        scored = model.transform(self._with_features(df)).drop("_names", "_vector")
        prediction = F.col("_linear")
        if self.group:
            corrections = lake.table("models", f"{self.name}/corrections").read()
            scored = scored.join(corrections, self.group, "left")
            prediction += F.coalesce("_correction", F.lit(0.0))
        # Round for reproducibility: the last digits depend on summation order during training.
        rounded = F.round(prediction, 6).alias(output_col)
        return scored.select(
            *(column for column in df.columns if column != output_col), rounded
        )
