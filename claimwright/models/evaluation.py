"""Evaluation of predicted probabilities against review verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, try_divide, zeroifnull

from claimwright.operators.running import accumulate_in_blocks, total

_PROBABILITY_BLOCKS = 4_096


def compute_auc(labelled: DataFrame, probability_col: str) -> DataFrame:
    """Return one row with the `is_fraud` class counts (`frauds`, `honest`) and the exact `auc`.

    ROC AUC is the probability that a fraudulent claim outscores a legitimate one; ties count half.
    """
    counts_by_score = labelled.groupBy(probability_col).agg(
        count_if("is_fraud").alias("frauds"), count_if(~col("is_fraud")).alias("honest")
    )
    cumulative = accumulate_in_blocks(
        counts_by_score,
        [],
        [probability_col],
        {"honest_so_far": total(col("honest"))},
        block=floor(col(probability_col) * _PROBABILITY_BLOCKS),
    )
    u_statistic = F.sum(col("frauds") * (col("honest_so_far") - col("honest") / 2))
    positives, negatives = (zeroifnull(F.sum(name)) for name in ("frauds", "honest"))
    auc = try_divide(try_divide(u_statistic, positives), negatives)
    return cumulative.agg(
        positives.alias("frauds"), negatives.alias("honest"), auc.alias("auc")
    )
