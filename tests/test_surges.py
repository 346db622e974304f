"""Tests that surge windows and episodes match a pure-Python reference for any window, slide and threshold."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions.rules import SurgeRule
from shelfcast.operators import surges
from tests.helpers import assert_rows, make_df, second

rules = st.builds(
    lambda threshold, slides_per_window, slide_seconds: SurgeRule(
        threshold, slides_per_window * slide_seconds, slide_seconds
    ),
    st.integers(0, 30),
    st.integers(1, 4),
    st.sampled_from([10, 30]),
)
# Each sale is an (offset in seconds, units) tuple.
sales = st.lists(
    st.tuples(st.integers(0, 240), st.integers(-20, 40)), min_size=8, max_size=40
)


def events(spark, sale_records):
    rows = [
        (1, second(0), second(offset), "P", None, units)
        for offset, units in sale_records
    ]
    return make_df(spark, "pos_events", rows)


def totals_by_start(sale_records, rule):
    totals = Counter()
    for offset, units in sale_records:
        last_start = offset - offset % rule.slide_seconds
        for start in range(
            last_start, offset - rule.window_seconds, -rule.slide_seconds
        ):
            totals[start] += units
    return totals


@settings(deadline=None, max_examples=12, derandomize=True)
@given(sales, rules)
def test_window_totals_and_episodes_match_reference(spark, sale_records, rule):
    totals = totals_by_start(sale_records, rule)
    totals_df = surges.compute_window_totals(events(spark, sale_records), rule).select(
        "window_start", "total_sales"
    )
    assert_rows(totals_df, [(second(start), total) for start, total in totals.items()])

    episodes = []
    for start in sorted(
        start for start, total in totals.items() if total > rule.threshold
    ):
        if not episodes or start > episodes[-1][-1] + rule.window_seconds:
            episodes.append([])
        episodes[-1].append(start)
    expected = []
    for window_starts in episodes:
        episode_start, episode_end = (
            window_starts[0],
            window_starts[-1] + rule.window_seconds,
        )
        total_units = sum(
            units
            for offset, units in sale_records
            if episode_start <= offset < episode_end
        )
        peak = max(totals[start] for start in window_starts)
        expected.append(
            (
                "P",
                None,
                second(episode_start),
                second(episode_end),
                len(window_starts),
                peak,
                total_units,
            )
        )
    assert_rows(surges.find_surge_episodes(events(spark, sale_records), rule), expected)


@pytest.mark.parametrize("windows_per_row", [1, 4])
@pytest.mark.parametrize(
    "rule", [SurgeRule(), SurgeRule(20, 45, 30), SurgeRule(-1, 50, 10)]
)
def test_candidates_match_reference_regardless_of_windows_per_row(
    spark, rule, windows_per_row
):
    sale_records = [(offset, offset % 47 - 9) for offset in range(-130, 250, 5)] + [
        (900, 60),
        (900, 60),
        (2000, -3),
    ]
    totals = totals_by_start(sale_records, rule)
    gross_totals = totals_by_start(
        [(offset, max(units, 0)) for offset, units in sale_records], rule
    )
    window_starts = [
        start for start, units in gross_totals.items() if units > rule.threshold
    ]
    candidates_df = surges.find_surge_candidates(
        events(spark, sale_records), rule, windows_per_row
    )
    assert_rows(
        candidates_df.select("alert_date", "total_sales"),
        [
            (second(start + rule.window_seconds), totals[start])
            for start in window_starts
        ],
    )


@pytest.mark.parametrize("windows_per_row", [1, 4])
def test_candidates_keep_null_ids_and_skip_null_event_time_or_units(
    spark, windows_per_row
):
    pre_epoch_offset = -1_800_000_000
    event_times = [second(119.999999), second(pre_epoch_offset - 0.5), None]
    rows = [
        (1, second(0), event_time, None, "", units)
        for event_time in event_times
        for units in (30, 30, None)
    ]
    candidates_df = surges.find_surge_candidates(
        make_df(spark, "pos_events", rows), SurgeRule(), windows_per_row
    )
    assert_rows(
        candidates_df.select("product_id", "store_id", "alert_date", "total_sales"),
        [
            (None, "", second(end), 60)
            for end in (120, 150, pre_epoch_offset, pre_epoch_offset + 30)
        ],
    )


def test_episodes_require_window_to_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="whole number of slides"):
        surges.find_surge_episodes(
            events(spark, []), SurgeRule(window_seconds=45, slide_seconds=30)
        )
