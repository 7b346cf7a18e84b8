"""Test that checks and streams are unaffected by splitting drop files across tasks. Malformed lines are synthetic."""

import gzip
import os
from datetime import date

import pytest

from fleetloom.session import overridden
from fleetloom.sources.drop_folder import DropFolder
from fleetloom.stations import drop_checks
from fleetloom.storage.snapshot import create_workspace_table
from fleetloom.streaming.runner import StreamConfig
from fleetloom.streaming.stations import watch_drop_folder
from tests.support import to_multiset

HEADER = "vendor_station_id;erp_station_number"
CSV_TEXT = "\n" * 300 + f"{HEADER}\n" + "V1;1\nV2;2\n\n" * 100 + "V3\n"
FIRST_FILE = "year=2026/month=3/day=1/first.csv"
FILES = {
    "nothing.csv": b"",
    FIRST_FILE: CSV_TEXT.encode(),
    "blank.csv": b" \n" * 200,
    "packed.csv.gz": gzip.compress(CSV_TEXT.replace("\n", "\r\n").encode()),
    "swapped.csv": CSV_TEXT.replace("V1;1\nV2;2", "V2;2\nV1;1", 1).encode(),
    "other.csv": b"station\n",
}
NON_EMPTY_FILES = (FIRST_FILE, "packed.csv.gz", "swapped.csv")


@pytest.fixture(params=[0, 10_000], ids=["split", "whole"])
def folder(spark, tmp_path, request):
    for mtime, (name, content) in enumerate(FILES.items(), 1_800_000_000):
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield DropFolder(
            spark, str(tmp_path / "in box"), whole_file_bytes=request.param
        )


def test_checks_count_and_number_lines_across_splits(spark, folder):
    lines_df = folder.filled_lines()
    assert to_multiset(
        drop_checks.build_manifest_from_lines(folder.files(), lines_df)
    ) == to_multiset(
        [
            (FIRST_FILE, date(2026, 3, 1), 201, 1, 3, None, "ok"),
            ("packed.csv.gz", None, 201, 1, 3, FIRST_FILE, "undated"),
            ("swapped.csv", None, 201, 1, 3, None, "undated"),
            ("blank.csv", None, 0, 0, 0, None, "empty"),
            ("other.csv", None, 0, 0, 0, None, "missing_key_column"),
        ]
    )

    quarantine = create_workspace_table(spark, "bad")
    accepted = create_workspace_table(spark, "good")
    drop_checks.quarantine_lines(lines_df, quarantine, accepted)
    assert to_multiset(quarantine.read()) == to_multiset(
        (name, 602, "V3", "too_few_fields") for name in NON_EMPTY_FILES
    )
    assert accepted.read().count() == 600

    columns_df = drop_checks.discover_columns(lines_df).select(
        "column_name", "file_count", "filled_values"
    )
    assert to_multiset(columns_df) == to_multiset(
        [
            ("vendor_station_id", 3, 603),
            ("erp_station_number", 3, 600),
            ("station", 1, 0),
        ]
    )


def test_mapping_stream_counts_each_record_once(spark, folder, tmp_path):
    mapping = create_workspace_table(spark, "mapping")
    stream_config = StreamConfig(str(tmp_path / "progress"))
    for _ in range(2):
        watch_drop_folder(folder, mapping, stream_config, files_per_batch=1)
    actual_df = mapping.read().select(
        "vendor_station_id", "ingest_year", "record_count"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("V1", "2026", 300), ("V2", "2026", 300), ("V3", "2026", 3)]
    )
