"""Test that approximate aggregates stay within their error bounds and exact ones match SQL."""

import bisect

import pytest

from shelfcast.plans import dashboard, live, patterns, sql
from tests.helpers import collect_rows, fetch_sql_rows


def assert_quantiles(estimates, sorted_values):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        lower_rank = bisect.bisect_left(sorted_values, estimate)
        upper_rank = bisect.bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.002) * len(sorted_values) + 1
        assert upper_rank >= (quantile - 0.002) * len(sorted_values) - 1


def pair_with_sql_rows(result_df, query, data_dir):
    return zip(
        sorted(collect_rows(result_df)),
        sorted(fetch_sql_rows(query, data_dir)),
        strict=True,
    )


def test_distinct_counts_are_within_five_percent(spark, any_data_dir):
    exact_sql = f"""
        WITH {sql.KEYED}
        SELECT coalesce(month, 'all'), count(*), coalesce(sum(sales) FILTER (NOT isnan(sales)), 0),
            count(DISTINCT store_nbr), count(DISTINCT family), count(DISTINCT (store_nbr, family))
        FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM keyed)
        GROUP BY ROLLUP (month)
    """
    for actual, expected in pair_with_sql_rows(
        dashboard.approx_kpis(spark, any_data_dir), exact_sql, any_data_dir
    ):
        assert actual[:3] == pytest.approx(expected[:3])
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_sales_quantiles_are_within_rank_error(spark, any_data_dir):
    exact_sql = """
        SELECT family, count(*), count(*) FILTER (sales > 500), list(sales ORDER BY sales)
        FROM sales_history WHERE family IS NOT NULL AND isfinite(sales) GROUP BY family
    """
    result_df = patterns.approx_sales_quantiles(spark, any_data_dir)
    for actual, expected in pair_with_sql_rows(result_df, exact_sql, any_data_dir):
        assert actual[:3] == expected[:3]
        assert_quantiles(actual[3:], expected[3])


def test_window_quantiles_are_within_rank_error(spark, any_data_dir):
    exact_sql = f"""
        WITH complete AS (SELECT * FROM pos_events WHERE COLUMNS(*) IS NOT NULL),
        {sql.sliding_window_ctes("complete")}
        SELECT store_id, count(*), count(*) FILTER (total_sales > 50), max(total_sales),
            list(total_sales ORDER BY total_sales)
        FROM totals GROUP BY store_id
    """
    result_df = live.approx_window_quantiles(spark, any_data_dir)
    for actual, expected in pair_with_sql_rows(result_df, exact_sql, any_data_dir):
        assert actual[:4] == expected[:4]
        assert_quantiles(actual[4:], expected[4])
