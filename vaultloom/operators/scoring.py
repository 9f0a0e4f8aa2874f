"""Train a binary classifier on grade columns to populate a computed satellite."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultloom.execution import cached
from vaultloom.functions.sql import quoted
from vaultloom.storage import read_text, write_text

# Label smoothing keeps the weights finite when the classes are perfectly separable.
_DOUBT = 0.001
# L2 regularization strength, divided by the row count so that it weakens as the training set grows.
_PRIOR_ROWS = 20


@dataclass(frozen=True)
class GradeModel:
    """A logistic regression on grades ranging from ``lowest`` to ``highest``.

    Each grade yields two features: its value centered on the scale's midpoint, and a missing-value
    indicator. Out-of-range grades are clamped to the scale. An untrained model scores 0.5.
    """

    grades: Sequence[str]
    lowest: float = 1.0
    highest: float = 5.0
    intercept: float = 0.0
    weights: Sequence[float] = ()

    def trained(self, rows: DataFrame, label: str) -> GradeModel:
        """Return a model fitted on the rows where the SQL predicate ``label`` is not null.

        Rows with identical grades are aggregated into weighted examples, so the optimizer does not
        rescan the source on each iteration. Returns an untrained model if either class is absent.
        """
        examples_df = (
            rows.selectExpr(*map(quoted, self.grades), f"double({label}) AS yes")
            .where("yes IS NOT NULL")
            .groupBy(*self.grades)
            .agg(F.count("*").alias("count"), F.sum("yes").alias("yes"))
            .selectExpr(
                f"array({', '.join(self._features)}) AS features",
                f"{_DOUBT}D + {1 - 2 * _DOUBT}D * yes / count AS label",
                "count",
                "yes",
            )
        )
        with cached(
            examples_df.withColumn("features", array_to_vector("features"))
        ) as training_df:
            total_count, positive_count = training_df.agg(
                F.sum("count"), F.sum("yes")
            ).first()
            if not total_count or positive_count in (0, total_count):
                return replace(self, intercept=0.0, weights=())
            # With so few features, Newton's method needs far fewer passes than gradient descent.
            fitted_model = GeneralizedLinearRegression(
                family="binomial",
                weightCol="count",
                regParam=_PRIOR_ROWS / total_count,
                tol=1e-2,
            ).fit(training_df)
        weights = fitted_model.coefficients.toArray().tolist()
        return replace(self, intercept=fitted_model.intercept, weights=weights)

    def score(self, rows: DataFrame, output_column: str = "score") -> DataFrame:
        """Add the predicted probability of the positive class as ``output_column``."""
        terms = (
            f"{weight!r}D * {feature}"
            for weight, feature in zip(self.weights, self._features)
        )
        margin_sql = " + ".join([f"{self.intercept!r}D", *terms])
        return rows.selectExpr(
            "*", f"1 / (1 + exp(-({margin_sql}))) AS {quoted(output_column)}"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GradeModel:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(read_text(spark, path)))

    @property
    def _features(self) -> list[str]:
        midpoint = (self.lowest + self.highest) / 2
        features = []
        for grade in map(quoted, self.grades):
            clamped_sql = (
                f"least(greatest(double({grade}), {self.lowest}D), {self.highest}D)"
            )
            features += [
                f"IF({grade} IS NULL, 0D, {clamped_sql} - {midpoint}D)",
                f"double({grade} IS NULL)",
            ]
        return features
