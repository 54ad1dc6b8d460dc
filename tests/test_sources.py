"""Tests for reading and writing CSV, JSON messages, staged files and JSON records."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from leadlight.plans.ingest.exports import csv_quarantine_malformed
from leadlight.plans.ingest.prepare import prepare_lead_data
from leadlight.plans.profiling.report import explore_leads_report
from leadlight.schema import EXPORT_SCHEMA, FIELD_TYPES
from leadlight.sources import csv_files, storage
from leadlight.sources.tables import read_table, stage_files
from leadlight.sources.topic import decode_messages
from tests.support import assert_same_rows, create_df, get_physical_plan


def make_export_line(**fields):
    return ",".join(fields.get(name, "") for name in FIELD_TYPES)


def test_read_exports_maps_columns_by_position_and_nulls_invalid_values(
    spark, tmp_path
):
    # Synthetic, intentionally malformed lines.
    lines = [
        "Some,Other,Header",
        make_export_line(
            prospect_id="  a\t",
            lead_number="+007",
            city='" x, y "',
            final_action="last",
        ),
        "   ",
        make_export_line(
            prospect_id="b",
            lead_number='"1,240"',
            city='""',
            listings_per_session="NaN",
        ),
        "c,1.0",
        make_export_line(
            prospect_id="d", lead_number="9" * 20, listings_per_session="4d"
        )
        + ",extra",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    leads_df = csv_files.read_exports(spark, str(tmp_path))
    assert leads_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in EXPORT_SCHEMA
    ]
    assert_same_rows(
        leads_df.select(
            "prospect_id", "lead_number", "city", "listings_per_session", "final_action"
        ),
        [
            ("a", 7, " x, y ", None, "last"),
            ("b", None, None, math.nan, None),
            ("c", None, None, None, None),
            ("d", None, None, None, None),
        ],
    )


def test_each_data_line_is_either_accepted_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    csv_quarantine_malformed(spark, awkward_dir, str(tmp_path))
    accepted = pq.read_table(tmp_path / "accepted")
    quarantined = pq.read_table(tmp_path / "quarantine").to_pylist()
    lines = {row["line_id"]: row for row in awkward["lead_csv_lines"]}
    assert accepted.schema.names == ["line_id", *FIELD_TYPES]
    written_ids = accepted["line_id"].to_pylist() + [
        row["line_id"] for row in quarantined
    ]
    assert sorted(written_ids) == sorted(
        line_id
        for line_id, row in lines.items()
        if row["line_no"] > 1 and row["line"].strip()
    )
    assert all(lines[row["line_id"]].items() <= row.items() for row in quarantined)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [" pad ", "\t", '"', '""', '\\"', "a\\", "\n", "a\r\nb", "cr\r", "#x", ","]
    pairs = [(text, text) for text in (*texts, "é" * 50_000)]
    df = create_df(spark, "first string, last string", pairs).repartition(3)
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path / "out"), df.schema), df)
    headers = {file.read_text().split("\n")[0] for file in tmp_path.glob("out/*.csv")}
    assert headers == {"first,last"}


@pytest.mark.parametrize(
    ("status", "payloads"),
    [
        # Synthetic, intentionally malformed payloads.
        ("unreadable", [None, "", "[{}]", "{", "null", "7", '"{}"', '{"a": NaN}']),
        ("unreadable", ["{} x", "{}{}", "{},{}", "{}]", "{},1]"]),
        (
            "mistyped",
            ['{"contacted": "1"}', '{"contacted": 1.0}', '{"browse_time": 1e2}'],
        ),
        (
            "mistyped",
            ['{"lead_number": 9223372036854775808}', '{"listings_per_session": "NaN"}'],
        ),
        (
            "ok",
            [
                "{}",
                " {}\n",
                '{"contacted": null}',
                '{"listings_per_session": 3, "x": [true]}',
            ],
        ),
    ],
)
def test_message_status(spark, status, payloads):
    decoded_df = decode_messages(
        create_df(spark, "payload string", [(text,) for text in payloads])
    )
    assert_same_rows(
        decoded_df.select("payload", "status"), [(text, status) for text in payloads]
    )


def test_payload_is_parsed_only_once(spark, tiny_dir):
    decoded_df = decode_messages(read_table(spark, tiny_dir, "topic_messages"))
    assert get_physical_plan(decoded_df).count("parseJson") == 1


def test_staging_overwrites_output_with_evenly_sized_files(spark, tmp_path):
    stage_files(spark.range(5), str(tmp_path / "staged"))
    staged_df = stage_files(
        spark.range(0, 5000, numPartitions=2), str(tmp_path / "staged")
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("staged/*.parquet")
    ]
    assert len(row_counts) == 100 and 48 <= min(row_counts) and max(row_counts) <= 52
    assert_same_rows(staged_df, spark.range(5000))


def test_publish_record_does_not_overwrite_existing_record(spark, tmp_path):
    path = str(tmp_path / "new" / "record.json")
    storage.publish_record(spark, path, {"city": "Bé"})
    with pytest.raises(FileExistsError):
        storage.publish_record(spark, path, {"city": "other"})
    assert storage.read_record(spark, path) == {"city": "Bé"}
    assert storage.list_names(spark, str(tmp_path / "new")) == ["record.json"]


def test_write_record_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(Py4JJavaError):
        storage.write_record(spark, str(tmp_path), {})


def test_checkpoints_are_written_to_shared_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = storage.checkpointed(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 10
    assert storage.new_temp_path(spark, "job").startswith(str(checkpoint_dir))


def test_jobs_leave_no_temporary_export_files(spark, tiny_dir, tmp_path):
    temp_dir = Path(storage.get_shared_dir(spark), "leadlight")
    existing_paths = set(temp_dir.glob("*"))
    prepared_df = prepare_lead_data(spark, tiny_dir, str(tmp_path), n_files=2)
    report_df = explore_leads_report(spark, tiny_dir)
    assert set(temp_dir.glob("*")) == existing_paths
    assert prepared_df.collect() and report_df.collect()
