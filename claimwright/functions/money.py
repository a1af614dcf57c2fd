"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Amounts that differ by no more than this tolerance are considered equal.
HALF_A_CENT = 0.005

_EXACT_TYPE = "decimal(28, 10)"


def positive_amount() -> Column:
    """Return the claim amount if it is positive, otherwise null."""
    return when(col("claim_amount") > 0, col("claim_amount"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0.0))


def decimal_part(amount: Column) -> Column:
    """Cast the amount to decimal so it can be added and subtracted without floating-point error.

    Amounts that overflow the decimal type go to `overflow_part`; `recombine` adds the two totals.
    """
    return amount.try_cast(_EXACT_TYPE)


def overflow_part(amount: Column) -> Column:
    """Return the amount if `decimal_part` cannot represent it, otherwise null."""
    return when(decimal_part(amount).isNull(), amount)


def recombine(decimal_total: Column, overflow_total: Column) -> Column:
    """Add the decimal and overflow totals, treating null as 0."""
    zero = lit(0.0)
    return coalesce(decimal_total.cast("double"), zero) + coalesce(overflow_total, zero)
