"""Check that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from leadlight.plans.evaluation.versions import approx_weekly_auc
from leadlight.plans.profiling.columns import approx_column_cardinality
from leadlight.plans.profiling.numbers import approx_numeric_quantiles
from leadlight.schema import FIELD_TYPES
from leadlight.streaming.health import stream_approx_serving_health
from tests.support import ONE_FILE_PER_BATCH, pairwise_auc, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, sorted_values, quantile, rel_error):
    """Assert that the estimate is in `sorted_values` at a rank close to the target quantile."""
    ranks = range(
        bisect_left(sorted_values, estimate) + 1,
        bisect_right(sorted_values, estimate) + 1,
    )
    assert any(
        abs(rank - quantile * len(sorted_values)) <= rel_error * len(sorted_values) + 1
        for rank in ranks
    )


def test_quantile_estimates(spark, data_dir):
    groups = run_sql(
        data_dir,
        """
        SELECT feature, contacted, list(x ORDER BY x) AS ordered
        FROM leads UNPIVOT (x FOR feature IN (total_visits, browse_time, listings_per_session))
        WHERE isfinite(x) AND contacted IN (0, 1) GROUP BY ALL
        """,
    )
    sorted_values = {
        (row["feature"], row["contacted"]): row["ordered"] for row in groups.to_pylist()
    }
    rows = approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(sorted_values)
    for row in rows:
        assert row.n == len(sorted_values[row.feature, row.contacted])
        assert_near_rank(
            row.estimate,
            sorted_values[row.feature, row.contacted],
            row.pct / 100,
            0.001,
        )


def test_cardinality_estimates(spark, data_dir):
    (non_null_counts,) = run_sql(
        data_dir, "SELECT count(COLUMNS(*)) FROM leads"
    ).to_pylist()
    (distinct_counts,) = run_sql(
        data_dir, "SELECT count(DISTINCT COLUMNS(*)) FROM leads"
    ).to_pylist()
    rows = approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(FIELD_TYPES)
    for name, n_non_null, estimate in rows:
        assert n_non_null == non_null_counts[name]
        assert abs(estimate - distinct_counts[name]) <= (
            max(2, 0.05 * distinct_counts[name]) if n_non_null else 0
        )


def test_weekly_auc_estimates(spark, data_dir):
    weeks = run_sql(
        data_dir,
        """
        SELECT model_version, date_trunc('week', received_at)::DATE AS week,
            list([score, contacted]) AS pairs
        FROM (SELECT DISTINCT * FROM score_log)
        WHERE score BETWEEN 0 AND 1 AND contacted IN (0, 1) GROUP BY ALL
        """,
    )
    scores = {
        (row["model_version"], row["week"]): row["pairs"] for row in weeks.to_pylist()
    }
    rows = approx_weekly_auc(spark, data_dir).collect()
    assert len(rows) == len(scores)
    for row in rows:
        pairs = scores[row.model_version, row.week_start]
        labels = [label for _, label in pairs]
        assert (row.n_positive, row.n_negative) == (labels.count(1), labels.count(0))
        assert row.approx_auc == pytest.approx(pairwise_auc(pairs), abs=0.003)


def test_serving_health_estimates_over_several_batches(spark, data_dir):
    daily_stats = run_sql(
        data_dir,
        """
        SELECT received_at::DATE AS day, count(*) AS n, count(DISTINCT prospect_id) AS prospects,
            list(ms ORDER BY ms) FILTER (error_code IS NULL AND ms >= 0) AS latencies
        FROM (SELECT *, (epoch_us(scored_at) - epoch_us(received_at)) / 1000 AS ms FROM score_log)
        WHERE serving = 'live' GROUP BY ALL
        """,
    )
    exact_by_day = {row["day"]: row for row in daily_stats.to_pylist()}
    rows = stream_approx_serving_health(
        spark, data_dir, pace=ONE_FILE_PER_BATCH
    ).collect()
    assert len(rows) == len(exact_by_day)
    for row in rows:
        exact = exact_by_day[row.score_day]
        assert (row.n_rows, row.n_timed) == (exact["n"], len(exact["latencies"] or []))
        assert abs(row.approx_prospects - exact["prospects"]) <= max(
            2, 0.05 * exact["prospects"]
        )
        for pct in (50, 95, 99):
            if row.n_timed:
                assert_near_rank(
                    row[f"p{pct}_ms"], exact["latencies"], pct / 100, 0.005
                )
            else:
                assert row[f"p{pct}_ms"] is None
