"""Tests for drop folders, bookmarks, Parquet schema drift and the catalog crawler."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from fleetloom.functions.paths import percent_decode
from fleetloom.session import overridden
from fleetloom.sources import bookmark
from fleetloom.sources.bookmark import Bookmark
from fleetloom.sources.catalog import crawl
from fleetloom.sources.drop_folder import DropFolder, restore_files
from fleetloom.sources.parquet import SchemaConflictError, read_merged
from fleetloom.stations.dataset import create_drop_folder
from fleetloom.stations.schema import DETAIL_COLUMNS, ID_PAIR_COLUMNS
from fleetloom.stations.sql import STATION_DROP_READ
from fleetloom.storage.workspace import unique_name
from tests.support import assert_matches_sql, to_multiset, table, write_files


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "year=2026/month=3/day=1/a.csv": "id;stn\n1;A\n",
        "deep/er/b.csv": "STN;id;extra\r\nB;2;x",
        "c.csv": "id;only",
    }
    folder = DropFolder(spark, write_files(tmp_path / "year=1999" / "in box", files))
    assert to_multiset(folder.records(["id", "stn", "extra"])) == to_multiset(
        [
            ("year=2026/month=3/day=1/a.csv", "1", "A", None, "2026", "03", "01"),
            ("deep/er/b.csv", "2", "B", "x", None, "00", "00"),
        ]
    )


def test_reads_compressed_files_and_skips_hidden_files(spark, tmp_path):
    write_files(tmp_path, {"_uploading.csv": "id\n1\n", ".trash/old.csv": "id\n2\n"})
    (tmp_path / "sent.csv.gz").write_bytes(gzip.compress(b"id\n3\n"))
    assert to_multiset(
        DropFolder(spark, str(tmp_path)).records(["id"]).select("id")
    ) == to_multiset([("3",)])


@pytest.mark.parametrize("whole_file_bytes", [0, 300])
def test_files_split_across_tasks_yield_same_records(spark, odd_data, whole_file_bytes):
    path = create_drop_folder(spark, odd_data)
    unsplit_lines = DropFolder(spark, path).filled_lines().toJSON().collect()
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        folder = DropFolder(spark, path, whole_file_bytes=whole_file_bytes)
        records = folder.records([*ID_PAIR_COLUMNS, *DETAIL_COLUMNS, "remark"])
        records = records.withColumn("file_path", percent_decode(records["file_path"]))
        assert_matches_sql(records, STATION_DROP_READ, odd_data)
        assert sorted(folder.filled_lines().toJSON().collect()) == sorted(unsplit_lines)


@pytest.mark.parametrize("whole_file_bytes", [0, 300])
def test_non_utf8_file_does_not_fail_read(spark, tmp_path, whole_file_bytes):
    (tmp_path / "a.csv").write_bytes(
        "id;gebäude\n1;Süd\nid;gebäude\n".encode("latin-1")
    )
    records = DropFolder(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    ).records(["id"])
    assert to_multiset(records.select("id")) == to_multiset([("1",), ("id",)])


CSV_EDGE_CASES = {
    "late header": ("\n" * 500 + " \r\n" * 100 + "id\n1", ["1"]),
    "last return alone": ("id\r\n" + "1\r\n" * 99 + "1\r", ["1"] * 99 + ["1\r"]),
    "marked": ("\N{BYTE ORDER MARK}id\r\n1\r", ["1\r"]),
    "marked and ended": ("\N{BYTE ORDER MARK}id\r\n1\r\n", ["1"]),
    "inner returns": ("id\n1\r2\r\r\n\r", ["1\r2\r", "\r"]),
    "blank": (" \n" * 300, []),
}


@pytest.mark.parametrize(
    "whole_file_bytes, ending", [(10_000, ".csv"), (0, ".csv"), (10_000, ".csv.gz")]
)
def test_csv_edge_cases_parse_identically_regardless_of_size_and_compression(
    spark, tmp_path, whole_file_bytes, ending
):
    for name, (text, _) in CSV_EDGE_CASES.items():
        (tmp_path / f"{name}{ending}").write_bytes(
            gzip.compress(text.encode()) if "gz" in ending else text.encode()
        )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records = DropFolder(
            spark, str(tmp_path), whole_file_bytes=whole_file_bytes
        ).records(["id"])
        actual = to_multiset(records.select("file_path", "id"))
    assert actual == to_multiset(
        (f"{name}{ending}", value)
        for name, (_, values) in CSV_EDGE_CASES.items()
        for value in values
    )


@pytest.mark.parametrize("name", ["../outside.csv", "/outside.csv", "in/_hidden.csv"])
def test_restore_files_rejects_hidden_paths_and_paths_outside_folder(
    spark, tmp_path, name
):
    with pytest.raises(Exception, match="hidden or lies outside"):
        restore_files(
            table(spark, "file_path string, file_text string", [(name, "id\n1")]),
            str(tmp_path / "drop"),
        )
    assert not list(tmp_path.rglob("*.csv"))


def test_bookmark_returns_files_until_claim_is_confirmed(spark, tmp_path):
    source_path = write_files(tmp_path / "in", {"it's 100% a+b.csv": "id\n1"})
    bookmark_path = str(tmp_path / "progress")
    abandoned_claim = Bookmark(spark, bookmark_path).claim(source_path)
    write_files(tmp_path / "in", {"b.csv": "id\n2"})
    claim = Bookmark(spark, bookmark_path).claim(source_path)
    assert (abandoned_claim.files.count(), claim.files.count()) == (1, 2)
    assert to_multiset(
        DropFolder(spark, source_path, abandoned_claim).records(["id"]).select("id")
    ) == to_multiset([("1",)])

    Bookmark(spark, bookmark_path).confirm(claim.name)
    assert Bookmark(spark, bookmark_path).claim(source_path) is None
    assert Bookmark(spark, bookmark_path).open_claims() == [abandoned_claim.name]


def test_bookmark_retains_processed_files_when_merging_claims(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bookmark, "CLAIMS_PER_MERGE", 2)
    job_bookmark = Bookmark(spark, str(tmp_path / "progress"))
    for i in range(6):
        claim = job_bookmark.claim(write_files(tmp_path / "in", {f"{i}.csv": "id"}))
        assert claim.files.count() == 1
        job_bookmark.confirm(claim.name)
    assert job_bookmark.claim(str(tmp_path / "in")) is None
    assert len(list((tmp_path / "progress" / "merged").iterdir())) == 2


@pytest.mark.parametrize("whole_file_bytes", [0, 100])
def test_claim_exceeding_max_named_files_returns_only_claimed_rows(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    def write_with_mtime(name, text, mtime):
        os.utime(f"{write_files(tmp_path / 'in', {name: text})}/{name}", (mtime, mtime))

    source_path = str(tmp_path / "in")
    job_bookmark = Bookmark(spark, str(tmp_path / "progress"))
    # The oldest file is deliberately corrupted for the test: a scan that opened it would fail.
    write_with_mtime("oldest.csv.gz", "not compressed", 1000)
    write_with_mtime("between.csv", "id\n1", 3000)
    job_bookmark.confirm(job_bookmark.claim(source_path).name)
    write_with_mtime("backdated.csv", "id\n2", 2000)
    write_with_mtime("newest.csv", "id\n3", 4000)
    monkeypatch.setattr(bookmark, "MAX_NAMED_FILES", 1)
    folder = DropFolder(
        spark,
        source_path,
        job_bookmark.claim(source_path),
        whole_file_bytes=whole_file_bytes,
    )
    assert to_multiset(folder.records(["id"]).select("id")) == to_multiset(
        [("2",), ("3",)]
    )


def test_read_merged_matches_columns_case_insensitively_and_rejects_type_conflicts(
    spark, tmp_path
):
    table(spark, "id int, Name string", [(1, "a")]).write.parquet(
        str(tmp_path), mode="append"
    )
    table(spark, "added bigint, name string, id int", [(9, "b", 2)]).write.parquet(
        str(tmp_path), mode="append"
    )
    assert to_multiset(
        read_merged(spark, str(tmp_path)).select("id", "name", "added")
    ) == to_multiset([(1, "a", None), (2, "b", 9)])

    table(spark, "id string", [("3",)]).write.parquet(str(tmp_path), mode="append")
    with pytest.raises(SchemaConflictError, match="STRING"):
        read_merged(spark, str(tmp_path))


def test_read_merged_allows_empty_folder_but_raises_on_missing_folder(spark, tmp_path):
    schema = StructType.fromDDL("id int")
    assert read_merged(spark, str(tmp_path), if_empty=schema).collect() == []
    with pytest.raises(AnalysisException):
        read_merged(spark, str(tmp_path / "mistyped"), if_empty=schema)


def test_crawl_discovers_new_files_partitions_and_columns(spark, tmp_path):
    folder = tmp_path / "Price-List's"
    database = unique_name("db")
    folder.mkdir()
    table_name = crawl(
        spark,
        str(folder),
        database=database,
        expected=StructType.fromDDL("id int, day string"),
    )
    assert table_name == f"`{database}`.table_price_list_s"
    assert spark.table(table_name).collect() == []

    table(spark, "id int, day string", [(1, "03")]).write.parquet(
        str(folder), "append", "day"
    )
    assert to_multiset(
        spark.table(crawl(spark, str(folder), database=database))
    ) == to_multiset([(1, "03")])

    evolved_df = table(
        spark, "id int, remark string, day string", [(2, "x", "03"), (3, "y", None)]
    )
    evolved_df.write.parquet(str(folder), "append", "day")
    for _ in range(2):
        crawl(spark, str(folder), database=database)
        assert to_multiset(spark.table(table_name)) == to_multiset(
            [(1, None, "03"), (2, "x", "03"), (3, "y", None)]
        )
    assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"


def test_crawl_logs_type_conflicts_and_updates_schema_after_migration(
    spark, tmp_path, caplog
):
    folder = str(tmp_path / "prices")
    database = unique_name("db")
    table(spark, "id int, price int, day string", [(1, 5, "03")]).write.parquet(
        folder, "append", "day"
    )
    crawl(spark, folder, database=database)
    drifted_df = table(
        spark,
        "id int, price string, remark string, day string",
        [(2, "6.5", "x", "04")],
    )
    drifted_df.write.parquet(folder, "append", "day")
    table_name = crawl(spark, folder, database=database)
    assert (
        "several types for price" in caplog.text
        and dict(spark.table(table_name).dtypes)["price"] == "int"
    )
    assert to_multiset(spark.table(table_name).drop("price")) == to_multiset(
        [(1, None, "03"), (2, "x", "04")]
    )

    drifted_df.write.parquet(folder, "overwrite", "day")
    assert to_multiset(
        spark.table(crawl(spark, folder, database=database))
    ) == to_multiset(drifted_df)


def test_crawl_rejects_table_name_registered_to_another_location(spark, tmp_path):
    database = unique_name("db")
    for parent in ("one", "two"):
        table(spark, "id int", [(1,)]).write.parquet(str(tmp_path / parent / "prices"))
    crawl(spark, str(tmp_path / "one" / "prices"), database=database)
    with pytest.raises(ValueError, match="exists"):
        crawl(spark, str(tmp_path / "two" / "prices"), database=database)
