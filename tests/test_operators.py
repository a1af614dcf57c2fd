"""Test generic operators against brute force on skewed data (one key has a third of the rows)."""

from datetime import date, timedelta
from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from claimwright.operators.dominance import count_dominated
from claimwright.operators.frames import non_null_indicator, with_frame_totals
from claimwright.operators.graph import connected_components, find_roots
from claimwright.operators.intervals import aggregate_covering, sessionize_intervals
from claimwright.operators.joins import equi_join, lookup
from claimwright.operators.latest import latest_per_key, latest_with_totals
from claimwright.operators.quantiles import exact_quantiles
from claimwright.operators.running import (
    accumulate,
    max_before,
    min_after,
    min_before,
    total,
)
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from tests.support.comparing import assert_same_rows, index_by_key, to_sorted_tuples
from tests.support.rows import make_df

EPOCH = date(1970, 1, 1)


def _random_event(rng: Random, event_id: int) -> dict:
    return {
        "id": event_id,
        "key": rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
        "day": rng.choice([None] + [EPOCH + timedelta(rng.randrange(-40, 40))] * 9),
        "value": rng.choice([None, *range(-3, 12)]),
    }


EVENTS = [_random_event(Random(event_id), event_id) for event_id in range(600)]


@pytest.fixture
def events(spark):
    return make_df(
        spark, EVENTS, "id int, key string, day date, value long"
    ).repartition(5)


def get_non_null_values(rows):
    return [row["value"] for row in rows if row["value"] is not None]


def test_only_hot_keys_are_salted(events):
    hot_keys = HotKeys.of(events, "key", ["key", "id"])
    assert to_sorted_tuples(
        events.filter(hot_keys.parts(["key"]) > 1).select("key").distinct()
    ) == [
        ("hot",),
        (None,),
    ]
    assert not hot_keys.has_any(["key", "id"])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how, nulls_match):
    labels_df = make_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("k1", 4)], "key string, label int"
    )
    salted_df = lookup(
        events, labels_df, ["key"], how, nulls_match, HotKeys.of(events, "key")
    )
    assert_same_rows(salted_df, equi_join(events, labels_df, ["key"], how, nulls_match))


def test_latest_row_per_key_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        ("a", 1, 2),
        ("a", 1, 2),
        (None, None, None),
    ]
    df = make_df(spark, rows, "key string, clock int, other int").repartition(3)
    expected = [("a", 1, 2), (None, None, None)]
    assert to_sorted_tuples(latest_per_key(df, ["key"], ["clock", "other"])) == expected
    assert (
        to_sorted_tuples(latest_with_totals(df, ["key"], ["clock", "other"]))
        == expected
    )


@pytest.mark.parametrize("is_salted", [False, True])
def test_window_frame_totals_respect_date_bounds(events, is_salted):
    frames = {"past": (-30, 0), "around": (-3, 3)}
    measures = {"sum": col("value"), "count": non_null_indicator("value")}
    hot_keys = HotKeys.of(events, "key") if is_salted else NO_HOT_KEYS
    totals = index_by_key(
        with_frame_totals(events, ["key"], "day", measures, frames, hot_keys), "id"
    )

    def is_in_frame(other, event, start_offset, end_offset):
        if None in (other["day"], event["day"]):
            return other["day"] == event["day"]
        return start_offset <= (other["day"] - event["day"]).days <= end_offset

    assert len(totals) == len(EVENTS)
    for event in EVENTS:
        partition_rows = [other for other in EVENTS if other["key"] == event["key"]]
        for name, bounds in frames.items():
            values = get_non_null_values(
                other for other in partition_rows if is_in_frame(other, event, *bounds)
            )
            assert totals[event["id"]][f"count_{name}"] == len(values)
            assert totals[event["id"]][f"sum_{name}"] == (
                sum(values) if values else None
            )


@pytest.mark.parametrize("profiled", ["true", "id > 300", "false"])
def test_running_aggregates_do_not_depend_on_partition_boundaries(events, profiled):
    value_col = col("value")
    aggregates = {
        "number": total(lit(1)),
        "high": max_before(value_col),
        "low": min_before(value_col),
        "next_day": min_after(col("day")),
    }
    running_df = accumulate(
        events, ["key"], ["day", "id"], aggregates, events.filter(profiled)
    )

    sorted_events = sorted(
        EVENTS, key=lambda event: (event["day"] or date.min, event["id"])
    )
    expected = {}
    for position, event in enumerate(sorted_events):
        preceding = [
            other for other in sorted_events[:position] if other["key"] == event["key"]
        ]
        following = [
            other
            for other in sorted_events[position + 1 :]
            if other["key"] == event["key"]
        ]
        expected[event["id"]] = event | {
            "number": len(preceding) + 1,
            "high": max(get_non_null_values(preceding), default=None),
            "low": min(get_non_null_values(preceding), default=None),
            "next_day": next(
                (other["day"] for other in following if other["day"]), None
            ),
        }
    assert index_by_key(running_df, "id") == expected


def test_quantiles_are_exact(events):
    probabilities = {
        "low": Fraction(1, 100),
        "third": Fraction(1, 3),
        "top": Fraction(1),
    }
    actual = index_by_key(
        exact_quantiles(events, ["key"], "value", probabilities), "key"
    )
    assert set(actual) == {
        event["key"] for event in EVENTS if event["value"] is not None
    }
    for key, row in actual.items():
        values = sorted(
            get_non_null_values(event for event in EVENTS if event["key"] == key)
        )
        expected = {
            name: values[ceil(p * len(values)) - 1] for name, p in probabilities.items()
        }
        assert row == {"key": key, "size": len(values), **expected}


def test_session_continues_while_any_earlier_interval_is_within_max_gap(spark):
    rows = [("a", 1, 10), ("a", 2, 3), ("a", 11, 12), ("a", 14, 14)]
    intervals_df = make_df(spark, rows, "key string, first int, last int")
    sessions_df = sessionize_intervals(
        intervals_df, "key", col("first"), col("last"), max_gap=1
    )
    actual = {
        start: (row["run"], row["gap"])
        for start, row in index_by_key(sessions_df, "first").items()
    }
    assert actual == {1: (0, None), 2: (0, None), 11: (0, None), 14: (1, 2)}


def test_each_covering_interval_is_aggregated_once_per_day(spark):
    rng = Random(3)
    days = [EPOCH + timedelta(n) for n in range(-70, 70)] + [date.min, date.max]
    intervals = [(rng.choice(days), rng.choice(days), n) for n in range(200)]
    intervals.append((date.min, date.max, 1000))
    totals_df = aggregate_covering(
        make_df(spark, [(day,) for day in days], "day date"),
        make_df(spark, intervals, "first date, last date, weight long"),
        [],
        "day",
        ("first", "last"),
        {"weight": (F.sum, col("weight"))},
    )
    expected = {
        day: sum(w for start, end, w in intervals if start <= day <= end)
        for day in days
    }
    assert dict(to_sorted_tuples(totals_df)) == expected


def test_dominated_points_are_counted_exactly(events):
    points_df = events.select("key", "id", "value").dropna()
    counts_df = count_dominated(
        points_df, points_df.withColumn("value", col("value") * 2), ["key"]
    )

    non_null_events = [
        event for event in EVENTS if None not in (event["key"], event["value"])
    ]
    expected = []
    for probe in non_null_events:
        partition_rows = (
            point for point in non_null_events if point["key"] == probe["key"]
        )
        ids = [
            p["id"]
            for p in partition_rows
            if p["id"] < probe["id"] and p["value"] <= probe["value"] * 2
        ]
        if ids:
            expected.append((probe["id"], len(ids), min(ids)))
    assert sorted(to_sorted_tuples(counts_df)) == expected


def test_find_roots_handles_long_chains_and_wide_trees(spark):
    chain = [(n, n - 1 if n else None) for n in range(300)]
    leaves = [(n, 7) for n in range(1000, 1200)]
    roots_df = find_roots(
        make_df(spark, [*chain, *leaves, (5000, None)], "node int, parent int")
    )
    actual = {
        node: (row["root"], row["depth"])
        for node, row in index_by_key(roots_df, "node").items()
    }
    expected = (
        {n: (0, n) for n, _ in chain}
        | {n: (0, 8) for n, _ in leaves}
        | {5000: (5000, 0)}
    )
    assert actual == expected


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(199)]
    star = [(n, 1000) for n in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(spark, [*chain, *star, *cycle, (3000, 3000)], "a int, b int")
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        list(range(200)),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]
