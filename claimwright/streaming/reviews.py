"""Stream-stream join of claim submissions with their subsequent reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, sequence, unix_micros

from claimwright.functions.rules import all_present
from claimwright.functions.times import MICROS_PER_HOUR, hours_between
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain_into
from claimwright.streaming.resends import deduplicate_stream

_MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR


def join_with_reviews(
    lake: Lake, records: DataFrame, reviews: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Update and return the table of reviews made up to `within_hours` after a submission.

    Either side may arrive first. The join key is the claim ID and submission week, which spreads a
    skewed claim across tasks and compares each review only with submissions close to it in time.
    """
    submission_keys = ["claim_id", "created_timestamp"]
    deduplicated = deduplicate_stream(
        records.filter(all_present(*submission_keys)).select(submission_keys)
    )
    submissions_table = lake.table("claim_submissions", deduplicated.schema)
    drain_into(deduplicated, lake.checkpoint("claim_submissions"), submissions_table)

    submitted_micros = unix_micros("created_timestamp")
    reviewed_micros = unix_micros("reviewed_at")
    max_delay_micros = within_hours * MICROS_PER_HOUR
    candidate_weeks = sequence(
        _week_bucket(reviewed_micros - max_delay_micros), _week_bucket(reviewed_micros)
    )
    joined = (
        submissions_table.stream(lake.bookmark("reviewed_submissions"))
        .withColumn("week", _week_bucket(submitted_micros))
        .join(
            reviews.withColumn("week", explode(candidate_weeks)), ["claim_id", "week"]
        )
        .filter((reviewed_micros - submitted_micros).between(0, max_delay_micros))
        .select("review_id", "created_timestamp", "claim_id", "reviewed_at", "is_fraud")
        .withColumn(
            "hours_to_review", hours_between("created_timestamp", "reviewed_at")
        )
    )
    table = lake.table("reviewed_submissions", joined.schema)
    drain_into(joined, lake.checkpoint("reviewed_submissions"), table, mode="append")
    return table.read()


def _week_bucket(micros: Column) -> Column:
    return floor(micros / _MICROS_PER_WEEK)
