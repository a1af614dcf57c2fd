"""Route late-arriving records to a side table instead of dropping them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DoubleType, TimestampType

from claimwright.functions.times import hours_between, utc_date
from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate_in_blocks, max_before
from claimwright.operators.skew import HotKeys
from claimwright.schemas import build_schema
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain
from claimwright.storage import materialize, release

# One row per landing time: 52,560 rows a year on a ten-minute schedule.
_LANDINGS_SCHEMA = build_schema(
    landed_at=TimestampType(), created_timestamp=TimestampType()
)
_HIGH_WATERMARKS_SCHEMA = build_schema(_LANDINGS_SCHEMA, high_mark=TimestampType())


def route_late_records(
    lake: Lake, records: DataFrame, max_hours_behind: float = 24
) -> DataFrame:
    """Append each record to `claims_on_time` or `claims_late`, and return the late table.

    Lateness is measured against a high watermark: the maximum event time of records that landed
    strictly earlier. Spark's watermark advances once per micro-batch; this one advances with every
    landing, so the result is independent of batch boundaries.

    It is also independent of file order: a first pass over the backlog only records its landings,
    and a second routes its records. If a later run brings records with earlier landing times that
    change the watermarks of already routed records, both tables are rebuilt.
    """
    landings = lake.table("landings", _LANDINGS_SCHEMA)
    watermarks = lake.table("landing_marks", _HIGH_WATERMARKS_SCHEMA)
    on_time_table = lake.table("claims_on_time", records.schema)
    late_schema = build_schema(
        records.schema, high_mark=TimestampType(), hours_behind=DoubleType()
    )
    late_table = lake.table("claims_late", late_schema)
    is_late = coalesce(col("hours_behind") > max_hours_behind, lit(False))

    def record_landings(batch_df: DataFrame, token: str) -> None:
        landings.replace(
            _max_event_time_per_landing(landings.read(before=token), batch_df), token
        )

    def route_batch(batch_df: DataFrame, token: str) -> None:
        previous = watermarks.read(before=token)
        all_landings = materialize(
            _max_event_time_per_landing(landings.read(), previous, batch_df)
        )
        current = watermarks.replace(_with_high_watermark(all_landings), token).drop(
            "created_timestamp"
        )
        watermarks_changed = (
            not previous.drop("created_timestamp").subtract(current).isEmpty()
        )
        if watermarks_changed:
            routed = (
                table.read(before=token).select(batch_df.columns)
                for table in (on_time_table, late_table)
            )
            batch_df = reduce(DataFrame.union, routed, batch_df)
        joined = lookup(
            batch_df, current, ["landed_at"], hot=HotKeys.of(batch_df, "landed_at")
        )
        with_lag = joined.withColumn(
            "hours_behind", hours_between("created_timestamp", "high_mark")
        )
        for table, condition in ((on_time_table, ~is_late), (late_table, is_late)):
            (table.replace if watermarks_changed else table.append)(
                with_lag.filter(condition), token
            )
        release(all_landings)

    drain(
        records.select(_LANDINGS_SCHEMA.names),
        lake.checkpoint("landings"),
        record_landings,
    )
    drain(records, lake.checkpoint("claims_late"), route_batch)
    on_time_table.compact_if_due()
    late_table.compact_if_due()
    return late_table.read()


def _max_event_time_per_landing(*dfs: DataFrame) -> DataFrame:
    combined = reduce(
        DataFrame.union, (df.select(_LANDINGS_SCHEMA.names) for df in dfs)
    )
    return combined.groupBy("landed_at").agg(
        F.max("created_timestamp").alias("created_timestamp")
    )


def _with_high_watermark(landings: DataFrame) -> DataFrame:
    """Add `high_mark`, the maximum event time across all earlier landings."""
    aggregates = {"high_mark": max_before(col("created_timestamp"))}
    return accumulate_in_blocks(
        landings, [], ["landed_at"], aggregates, block=utc_date("landed_at")
    )
