"""A probability model for categorical features of any cardinality.

A prediction is the base rate plus one additive effect per feature group. Groups are fitted
sequentially, each on the residuals of the previous ones, and effects with few observations are
shrunk toward zero. Effects are stored as tables rather than a coefficient vector, so they scale
with the data, and each can be interpreted directly as a change in probability.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from assaykit.functions.numbers import sum_or_zero
from assaykit.functions.text import or_default
from assaykit.operators.joins import skew_join
from assaykit.storage import files
from assaykit.storage.scratch import materialize, materialize_as_table

FeatureGroup = Sequence[str]

# Keeps predicted probabilities away from exactly 0 and 1.
_PROBABILITY_EPSILON = 0.001


@dataclass(frozen=True)
class RateModel:
    """A base rate plus one table per feature group, mapping feature values to an ``effect``."""

    base_rate: float
    effects: Sequence[DataFrame] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        feature_groups: Sequence[FeatureGroup],
        prior_cases: float,
    ) -> RateModel:
        """Fit the model to the boolean column ``label_col``. Features must not be null.

        Each effect is smoothed with ``prior_cases`` pseudo-observations of zero effect. The input
        is scanned once and aggregated by feature combination. Empty input gives a base rate of 0.5.
        """
        features = sorted({name for group in feature_groups for name in group})
        counts = materialize(
            df.groupBy(*features).agg(
                count("*").alias("_cases"), count_if(label_col).alias("_hits")
            )
        )
        positives, total = counts.agg(
            sum_or_zero("_hits"), sum_or_zero("_cases")
        ).first()
        model = cls((positives + 1) / (total + 2))
        for group in feature_groups:
            residual = F.sum(col("_hits") - col("_cases") * col("_rate"))
            effect = (residual / (F.sum("_cases") + prior_cases)).alias("effect")
            effect_table = model.predict(counts, "_rate").groupBy(*group).agg(effect)
            model = cls(
                model.base_rate,
                (*model.effects, materialize_as_table(effect_table, "effects")),
            )
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen feature values have no effect."""
        scored = df.withColumn(output_col, lit(self.base_rate))
        for effect_table in self.effects:
            scored = (
                skew_join(
                    scored, effect_table, effect_table.drop("effect").columns, "left"
                )
                .withColumn(
                    output_col,
                    _clip_probability(col(output_col) + or_default(col("effect"), 0.0)),
                )
                .drop("effect")
            )
        return scored.select(*df.columns, output_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        for index, effect_table in enumerate(self.effects):
            effect_table.write.parquet(f"{path}/term_{index}")
        metadata = {"base_rate": self.base_rate, "terms": len(self.effects)}
        files.write_text_atomically(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RateModel:
        """Load a saved model."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        effect_paths = [f"{path}/term_{index}" for index in range(metadata["terms"])]
        return cls(
            metadata["base_rate"],
            [spark.read.parquet(effect_path) for effect_path in effect_paths],
        )


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
