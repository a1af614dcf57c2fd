"""Run time helpers. Jobs take their run time as input, not from the clock, to be reproducible."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

_TRAINING_WEEKS = 39


def to_utc(timestamp: datetime) -> datetime:
    """Convert `timestamp` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of `day`: midnight UTC at the start of the next day."""
    return start_of_day(day + timedelta(days=1))


def make_run_id(run_time: datetime) -> str:
    """Build the ID under which a run's writes are recorded. Retries get the same ID."""
    return to_utc(run_time).strftime("run_%Y%m%d_%H%M%S")


@dataclass(frozen=True)
class ReportPeriod:
    """Reporting dates derived from the UTC timestamp `now`."""

    now: datetime

    @property
    def today(self) -> date:
        """The as-of date on which policies must be active."""
        return self.now.date()

    @property
    def previous_close(self) -> date:
        """The last day of the previous month, used as the comparison baseline."""
        return self.today.replace(day=1) - timedelta(days=1)

    @property
    def holdout_start(self) -> date:
        """The first day of the current quarter, where model training ends and evaluation starts."""
        return date(self.now.year, (self.now.month - 1) // 3 * 3 + 1, 1)

    @property
    def training_start(self) -> date:
        """The start of the forecast training window, which spans three quarters in whole weeks."""
        return self.holdout_start - timedelta(weeks=_TRAINING_WEEKS)
