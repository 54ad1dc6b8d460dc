"""Check that no single extreme row fails a job. The rows are synthetic."""

import shutil

import pytest

from leadlight.plans.features.activity import behaviour_features
from leadlight.plans.ingest import exports
from leadlight.plans.ingest.prepare import prepare_lead_data
from leadlight.plans.profiling.report import explore_leads_report
from leadlight.streaming import activity
from leadlight.streaming.end_to_end import csv_to_scores_end_to_end
from tests.support import assert_same_rows, at, append_to_tables

DECLARED_CELLS = 'wide,1,"a, b",,,,1,' + "," * 29 + "last"


def create_archive_with_lines(tiny_dir: str, output_dir, *lines: str) -> str:
    extra_rows = [
        {"line_id": -line_no, "file_name": "extreme", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 2)
    ]
    data_dir = append_to_tables(output_dir, lead_csv_lines=extra_rows)
    shutil.copy(
        f"{tiny_dir}/lead_csv_lines.parquet", f"{data_dir}/lead_csv_lines.parquet"
    )
    return data_dir


@pytest.fixture(scope="module")
def extreme_dir(tiny_dir, tmp_path_factory) -> str:
    lines = DECLARED_CELLS + ',x,"y,z",' * 7000, " \x01\x02\t"
    return create_archive_with_lines(
        tiny_dir, tmp_path_factory.mktemp("extreme"), *lines
    )


def test_ignores_extra_cells_and_parses_control_characters_as_row(spark, extreme_dir):
    leads = exports.csv_read_typed(spark, extreme_dir)
    extreme_leads = leads.filter(leads.prospect_id.isin("wide", "\x01\x02"))
    assert_same_rows(
        extreme_leads.select(
            "prospect_id", "lead_number", "capture_channel", "final_action"
        ),
        [("wide", 1, "a, b", "last"), ("\x01\x02", None, None, None)],
    )


def test_malformed_lines_are_quarantined_with_cell_counts(spark, extreme_dir):
    assert_same_rows(
        exports.csv_quarantine_malformed(spark, extreme_dir).filter("line_id < 0"),
        [(-2, 21_037, "too_many_cells", None), (-3, 1, "too_few_cells", None)],
    )


@pytest.mark.parametrize(
    "job", [exports.schema_violation_counts, explore_leads_report, prepare_lead_data]
)
def test_extra_cells_do_not_affect_results(spark, tiny_dir, extreme_dir, tmp_path, job):
    baseline_dir = create_archive_with_lines(
        tiny_dir, tmp_path, DECLARED_CELLS, '"\x01\x02"'
    )
    assert_same_rows(job(spark, extreme_dir), job(spark, baseline_dir))


def test_wide_line_is_processed_end_to_end(spark, extreme_dir):
    assert (
        csv_to_scores_end_to_end(spark, extreme_dir)
        .filter("prospect_id = 'wide'")
        .count()
        == 1
    )


def test_handles_bigint_overflow_in_dwell_time_sum(spark, awkward, tmp_path):
    event = {
        "prospect_id": "p",
        "dwell_seconds": 2**62,
        "event_time": at(),
        "arrived_at": at(),
    }
    events = [event | {"event_id": event_id} for event_id in range(3)]
    data_dir = append_to_tables(tmp_path, site_activity=events, leads=awkward["leads"])
    for job in (behaviour_features, activity.stream_score_activity):
        assert job(spark, data_dir).first().browse_time == 3 * 2**62 // 60
    for job in (activity.stream_visits, activity.stream_feature_store):
        assert_same_rows(
            job(spark, data_dir).select("n_events", "browse_seconds"), [(3, None)]
        )
