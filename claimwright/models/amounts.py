"""Model of the expected claim amount for a treatment.

The log amount is modelled as an intercept plus one effect each for claim type, diagnosis and
hospital. Effects are shrunk towards zero, so rare values have little influence and unseen values
have none. They are stored as tables rather than one vector to support high-cardinality factors.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, zeroifnull
from pyspark.sql.types import DoubleType, StringType

from claimwright.functions.text import canonical_code
from claimwright.operators.joins import lookup
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.schemas import build_schema
from claimwright.sources.lake import Lake
from claimwright.storage import materialize

log = logging.getLogger(__name__)

FACTORS = ("claim_type", "diagnosis_code", "hospital_id")

_EFFECTS_SCHEMA = build_schema(
    factor=StringType(), value=StringType(), effect=DoubleType()
)
_BASE = "base"

# Smoothing pseudo-count: each effect is averaged with this many zero-effect claims.
_PRIOR_CLAIMS = 5


@dataclass(frozen=True)
class AmountModel:
    """A log-scale intercept (`base`) and one table of `value` and `effect` per factor."""

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        claims: DataFrame,
        factors: Sequence[str] = FACTORS,
        hot: HotKeys = NO_HOT_KEYS,
    ) -> "AmountModel":
        """Train on positive amounts, fitting each factor to the residuals of the previous ones."""
        group_totals = materialize(
            claims.filter(col("claim_amount") > 0)
            .groupBy(*factors)
            .agg(
                count("*").alias("claims"),
                F.sum(F.log("claim_amount")).alias("log_total"),
            )
        )
        model = cls(
            group_totals.agg(F.sum("log_total") / F.sum("claims")).first()[0] or 0.0, {}
        )
        residual_sum = F.sum(
            col("log_total") - col("claims") * F.log("expected_amount")
        )
        for factor in factors:
            by_value = model.predict(group_totals, hot).groupBy(
                canonical_code(factor).alias("value")
            )
            effect = by_value.agg(
                (residual_sum / (F.sum("claims") + _PRIOR_CLAIMS)).alias("effect")
            )
            model = cls(model.base, {**model.effects, factor: materialize(effect)})
        return model

    def predict(self, claims: DataFrame, hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
        """Add an `expected_amount` column, ignoring case and padding in factor values."""
        df = claims.withColumn("expected_amount", lit(self.base))
        for factor, effects in self.effects.items():
            join_key = _canonical_column_name(factor)
            keyed = df.withColumn(join_key, canonical_code(factor))
            joined = lookup(
                keyed,
                effects.toDF(join_key, "effect"),
                [join_key],
                nulls_match=True,
                hot=hot,
            )
            adjusted = col("expected_amount") + zeroifnull("effect")
            df = joined.withColumn("expected_amount", adjusted).drop(join_key, "effect")
        return df.withColumn("expected_amount", exp("expected_amount"))

    def save(self, lake: Lake, table_name: str) -> None:
        """Save the model to `table_name`, overwriting the table."""
        base_cols = lit(_BASE), lit(None).cast("string"), lit(self.base)
        df = lake.spark.range(0, 1, numPartitions=1).select(*base_cols)
        for factor, effects in self.effects.items():
            df = df.union(effects.select(lit(factor), "value", "effect"))
        lake.table(table_name, _EFFECTS_SCHEMA).replace(df.toDF(*_EFFECTS_SCHEMA.names))

    @classmethod
    def load(cls, lake: Lake, table_name: str) -> "AmountModel":
        """Load the model from `table_name`."""
        df = lake.table(table_name, _EFFECTS_SCHEMA).read()
        factors = dict(df.groupBy("factor").agg(F.max("effect")).collect())
        base = factors.pop(_BASE)
        return cls(
            base, {f: df.filter(df.factor == f).drop("factor") for f in sorted(factors)}
        )


def find_hot_factor_values(claims: DataFrame) -> HotKeys:
    """Find the skewed factor values that `fit` and `predict` should spread across tasks."""
    canonical_cols = {
        _canonical_column_name(factor): canonical_code(factor) for factor in FACTORS
    }
    return HotKeys.of(claims.withColumns(canonical_cols), *canonical_cols)


def compute_prediction_error(predictions: DataFrame, model: AmountModel) -> DataFrame:
    """Compute the mean absolute log error of `expected_amount` and an intercept-only baseline."""
    log_amount = F.log("claim_amount")
    return predictions.agg(
        count("*").alias("claims"),
        avg(F.abs(F.log("expected_amount") - log_amount)).alias("log_error"),
        avg(F.abs(model.base - log_amount)).alias("baseline_log_error"),
    )


def train_and_predict(lake: Lake, claims: DataFrame, cutoff: date) -> DataFrame:
    """Train on claims dated before `cutoff`, save the model and predict from `cutoff` onwards.

    The holdout error is logged and written to `amount_model_quality`.
    """
    positive_claims = materialize(claims.filter(col("claim_amount") > 0))
    hot = find_hot_factor_values(positive_claims)
    AmountModel.fit(positive_claims.filter(col("claim_date") < cutoff), hot=hot).save(
        lake, "amount_model"
    )
    model = AmountModel.load(lake, "amount_model")
    holdout = model.predict(positive_claims.filter(col("claim_date") >= cutoff), hot)
    predictions = lake.publish(
        "expected_amounts",
        holdout.select("claim_id", "claim_amount", "expected_amount"),
    )
    metrics = lake.publish(
        "amount_model_quality", compute_prediction_error(predictions, model)
    )
    log.info("Amount model on claims from %s: %s", cutoff, metrics.first().asDict())
    return predictions


def _canonical_column_name(factor: str) -> str:
    return f"_canonical_{factor}"
