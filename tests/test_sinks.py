import math
import zipfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    assert_true,
    desc,
    format_string,
    lit,
    spark_partition_id,
)

from tallyband import storage
from tallyband.sinks.merging import MergedTable
from tallyband.sinks.publishing import Publisher
from tallyband.sinks.tables import (
    BACKUP_DIR,
    replace_partition,
    replace_partitions,
    replace_table,
)
from tallyband.sinks.workbooks import (
    MAX_RECORDS,
    read_workbooks,
    write_numbered_workbooks,
    write_workbooks,
)
from tallyband.storage import Location, create_scratch_folder
from tests.compare import assert_rows, get_query_plan, collect_rows
from tests.plain_files import parse_sheet_rows

FIXED_TIMESTAMP = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)


def inject_failure(df):
    """Return a DataFrame with the same schema that fails on evaluation, simulating an interrupted job."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "stopped").isNull()
    )


@pytest.fixture
def publisher(spark, tmp_path):
    return Publisher(spark, tmp_path, clock=lambda: FIXED_TIMESTAMP)


def test_saves_in_same_second_create_distinct_versions(spark, publisher):
    versions = [publisher.publish(spark.range(size)) for size in (3, 0, 1)]
    assert versions == [
        "v_20260101_120000",
        "v_20260101_120000_000001",
        "v_20260101_120000_000002",
    ]
    assert publisher.versions() == versions
    assert [publisher.read_version(version).count() for version in versions] == [
        3,
        0,
        1,
    ]
    assert (
        collect_rows(publisher.read_latest())
        == collect_rows(spark.read.parquet(publisher.latest_folder.path))
        == [(0,)]
    )


def test_versions_stay_ordered_when_clock_moves_backwards(spark, tmp_path):
    non_utc_timestamp = FIXED_TIMESTAMP.astimezone(timezone(timedelta(hours=2)))
    timestamps = iter(
        [
            FIXED_TIMESTAMP,
            FIXED_TIMESTAMP - timedelta(hours=1),
            non_utc_timestamp + timedelta(seconds=1),
        ]
    )
    publisher = Publisher(spark, tmp_path, clock=lambda: next(timestamps))
    versions = [publisher.save_version(spark.range(1)) for _ in range(3)]
    assert (
        versions
        == publisher.versions()
        == ["v_20260101_120000", "v_20260101_120000_000001", "v_20260101_120001"]
    )


def test_failed_publish_exposes_no_version_and_preserves_latest(spark, publisher):
    first_version = publisher.publish(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        publisher.publish(inject_failure(spark.range(5)))
    assert publisher.versions() == [first_version]
    assert not publisher.recover()
    assert publisher.read_latest().count() == 2
    with pytest.raises(FileNotFoundError):
        publisher.read_version(f"{first_version}_000001")


def test_recovery_updates_latest_to_most_recent_version(spark, publisher):
    publisher.publish(spark.range(2))
    publisher.save_version(spark.range(3))
    assert publisher.read_latest().count() == 2
    assert publisher.recover() and not publisher.recover()
    assert publisher.read_latest().count() == 3


@pytest.mark.parametrize("saved_by", ["this run", "an earlier run"])
def test_failed_save_preserves_latest(
    spark, publisher, tmp_path, monkeypatch, saved_by
):
    with monkeypatch.context() as patch:
        if saved_by == "an earlier run":
            patch.setattr(SparkContext, "applicationId", "earlier")
        publisher.save_latest(spark.range(2))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stopped"):
        publisher.save_latest(inject_failure(spark.range(5)))
    assert paths_before <= set(tmp_path.rglob("*"))
    assert_rows(Publisher(spark, tmp_path).read_latest(), [(0,), (1,)])


def test_failed_swap_rolls_back_latest(spark, publisher, monkeypatch):
    def fail_on_draft_move(source, target):
        if source.name == "draft":
            raise InterruptedError
        original_move_to(source, target)

    original_move_to = Location.move_to
    publisher.save_latest(spark.range(2))
    monkeypatch.setattr(Location, "move_to", fail_on_draft_move)
    with pytest.raises(InterruptedError):
        publisher.save_latest(spark.range(5))
    assert publisher.read_latest().count() == 2


def test_latest_stays_readable_until_replacement_is_complete(spark, tmp_path):
    observed_counts = []
    Publisher(spark, tmp_path).save_latest(spark.range(5))
    publisher = Publisher(
        spark,
        tmp_path,
        attach=lambda *_: observed_counts.append(publisher.read_latest().count()),
    )
    publisher.save_latest(publisher.read_latest().filter("id < 2"))
    assert (observed_counts, publisher.read_latest().count()) == ([5], 2)
    assert {path.name for path in tmp_path.iterdir()} == {"latest", "_tables"}


def test_missing_latest_falls_back_to_saved_version(spark, publisher):
    publisher.save_version(spark.range(2))
    assert publisher.read_latest().count() == 2
    publisher.recover()
    assert spark.read.parquet(publisher.latest_folder.path).count() == 2


def test_recovery_preserves_version_attachments(spark, tmp_path):
    def attach_workbooks(rows, folder):
        write_workbooks(rows, f"{folder}/_books", [asc("id")], records_per_book=1)

    version = Publisher(spark, tmp_path, attach=attach_workbooks).save_version(
        spark.range(3)
    )
    assert Publisher(spark, tmp_path).recover()
    original, copied = (
        {
            path.name: path.read_bytes()
            for path in (output_dir / "_books").glob("*.xlsx")
        }
        for output_dir in (tmp_path / "versions" / version, tmp_path / "latest")
    )
    assert len(original) == 3 and copied == original
    assert (
        read_workbooks(
            spark, str(tmp_path / "latest" / "_books"), [("id", "bigint")]
        ).count()
        == 3
    )


def test_publish_is_idempotent_per_tag(spark, publisher):
    with pytest.raises(Exception, match="stopped"):
        publisher.publish(inject_failure(spark.range(5)), tag="a/b")
    version = publisher.save_version(spark.range(2), tag="a/b")
    assert publisher.publish(spark.range(9), tag="a/b") == version
    assert publisher.versions() == [version]
    assert publisher.read_latest().count() == 2


def test_read_latest_raises_before_first_save(publisher):
    with pytest.raises(FileNotFoundError):
        publisher.read_latest()


def test_folder_with_unrelated_data_is_never_overwritten(spark, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), tmp_path, "records")
    for name in ("", ".", "..", "a/../records"):
        with pytest.raises(ValueError):
            replace_table(spark.range(1), tmp_path, name)
    with pytest.raises(ValueError):
        replace_partition(spark.range(1), tmp_path, "other", "part", "1/../../records")
    assert (tmp_path / "records" / "notes.txt").read_text() == "keep"


def test_replace_table_overwrites_current_run_and_backs_up_earlier_run(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(SparkContext, "applicationId", "earlier")
        replace_table(spark.range(1), tmp_path, "records")
    replace_table(spark.range(2), tmp_path, "records")
    assert replace_table(spark.range(3), tmp_path, "records").count() == 3
    (backup_path,) = (tmp_path / BACKUP_DIR / "records").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 1


def test_failed_partition_overwrite_preserves_existing_partitions(
    spark, table, tmp_path
):
    replace_partitions(
        table("n int, part int", (1, 1), (2, 2)), tmp_path, "parts", "part"
    )
    with pytest.raises(Exception, match="stopped"):
        replace_partitions(
            inject_failure(table("n int, part int", (9, 1))), tmp_path, "parts", "part"
        )
    assert_rows(
        replace_partitions(table("n int, part int", (7, 2)), tmp_path, "parts", "part"),
        [(1, 1), (7, 2)],
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def sum_by_key(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


@pytest.fixture
def sums(spark, tmp_path):
    return MergedTable(
        spark, tmp_path / "my sums", "k string, n bigint", ["k"], sum_by_key
    )


def test_merge_upserts_each_load_exactly_once(table, sums):
    assert sums.merge("empty", table("k string, n int"))
    assert sums.merge("one", table("k string, n int", ("a", 1), ("a", 1), (None, 5)))
    assert sums.merge("two", table("n int, k string", (10, "a"), (10, "b"), (10, None)))
    assert not sums.merge("one", table("k string, n int", ("a", 99)))
    assert sums.applied_loads() == ["empty", "one", "two"]
    assert_rows(sums.read(), [("a", 12), ("b", 10), (None, 15)])


def make_strided_keys(spark, step):
    return spark.range(0, 100_000, step).select(
        format_string("%06d", "id").alias("k"), lit(1).alias("n")
    )


def test_small_load_spanning_key_range_writes_only_its_own_rows(spark, sums, tmp_path):
    sums.merge("large", make_strided_keys(spark, 1))
    files_before = set(tmp_path.rglob("*.parquet"))
    sums.merge("small", make_strided_keys(spark, 1_000))
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before <= files_after
        and spark.read.parquet(*map(str, files_after - files_before)).count() == 100
    )
    assert_rows(sums.read().groupBy("n").count(), [(1, 99_900), (2, 100)])


def test_compaction_range_partitions_by_key_and_preserves_load_history(
    spark, sums, tmp_path
):
    sums.merge("one", make_strided_keys(spark, 10))
    sums.merge("two", make_strided_keys(spark, 25))
    rows = collect_rows(sums.read())
    assert sums.compact(rows_per_file=5_000) == []
    assert not sums.merge("two", make_strided_keys(spark, 25))
    assert_rows(sums.read(), rows)
    assert "Exchange" not in get_query_plan(sums.read())
    keys_per_file = sorted(
        pq.read_table(file)["k"].to_pylist() for file in tmp_path.rglob("*.parquet")
    )
    assert 3 <= len(keys_per_file) <= 6 and all(
        0 < len(keys) <= 5_000 for keys in keys_per_file
    )
    assert [key for keys in keys_per_file for key in keys] == sorted(
        key for key, _ in rows
    )


def test_compaction_reports_but_retains_parts_from_other_runs(table, sums, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_own_folders", {})
        sums.merge("one", table("k string, n int", ("a", 1)))
    sums.merge("two", table("k string, n int", ("a", 1)))
    (retained_path,) = sums.compact()
    assert any(Path(retained_path).glob("*.parquet"))
    assert_rows(sums.read(), [("a", 2)])


def test_failure_before_commit_preserves_previous_table(table, sums, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    sums.merge("one", table("k string, n int", ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_text", fail_commit)
        sums.merge("two", table("k string, n int", ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_text", fail_commit)
        sums.compact()
    assert_rows(sums.read(), [("a", 1)])
    assert sums.merge("two", table("k string, n int", ("a", 1)))
    assert_rows(sums.read(), [("a", 2)])


def test_concurrent_merge_fails_on_commit_conflict(spark, table, sums, tmp_path):
    def sum_after_concurrent_merge(rows):
        sums.merge("fast", table("k string, n int", ("a", 1)))
        return sum_by_key(rows)

    slow_writer = MergedTable(
        spark,
        tmp_path / "my sums",
        "k string, n bigint",
        ["k"],
        sum_after_concurrent_merge,
    )
    with pytest.raises(FileExistsError):
        slow_writer.merge("slow", table("k string, n int", ("b", 1)))
    assert sums.applied_loads() == ["fast"]


def test_workbook_round_trip_preserves_cell_values(spark, table, tmp_path):
    texts = ["", " padded ", "N/A", "<&>\"'", "a\r\nb\tc", "\x00\x1f\uffff"]
    texts += ["_x0041_", "_x0041\x01", "=1+1", "澄😀", None]
    rows = [(2**62 + n, text, None, None, None, None) for n, text in enumerate(texts)]
    rows += [
        (1, None, 0.1 + 0.2, True, date(2024, 2, 29), Decimal("12.50")),
        (2, None, 1e300, False, None, Decimal("3.00")),
        (3, None, -math.inf, None, None, Decimal("1234567890123456.78")),
        (4, None, 5e-324, None, None, None),
        (-(2**63), None, None, None, None, None),
        (None, None, None, None, None, None),
    ]
    df = table(
        "id bigint, `my text.1` string, x double, flag boolean, day date, money decimal(18,2)",
        *rows,
    )
    folder = str(tmp_path / "my export")
    write_workbooks(df, folder, [asc("id")])
    assert_rows(
        read_workbooks(spark, folder, df.dtypes).drop("book_no", "sheet_row"), rows
    )


def test_cells_use_native_types_unless_precision_would_be_lost(table, tmp_path):
    df = table(
        "a bigint, b bigint, c double, d double, e boolean",
        (10**15 - 1, 10**15, 0.5, math.nan, True),
    )
    write_workbooks(df, str(tmp_path), [asc("a")])
    with zipfile.ZipFile(tmp_path / "export-00001.xlsx") as archive:
        _, data_row = ElementTree.fromstring(archive.read("xl/worksheets/sheet1.xml"))[
            0
        ]
    assert [
        (cell.get("r"), cell.get("t"), "".join(cell.itertext())) for cell in data_row
    ] == [
        ("A2", None, "999999999999999"),
        ("B2", "inlineStr", "1000000000000000"),
        ("C2", None, "0.5"),
        ("D2", None, ""),
        ("E2", "b", "1"),
    ]


def test_groups_are_split_across_workbooks_with_safe_file_names(
    spark, table, tmp_path, as_if_large
):
    groups = ["a", "A", "a ", "", None, "../..", "é" * 500]
    df = table(
        "g string, n int", *((group, n) for n in (5, 3, 1, 4, 2) for group in groups)
    )
    manifest = write_workbooks(
        df, str(tmp_path), [asc("n")], group_by=["g"], records_per_book=2
    )
    assert_rows(
        manifest.drop("file_name"),
        [(group, *entry) for group in groups for entry in [(1, 2), (2, 2), (3, 1)]],
    )

    workbook_paths = list(tmp_path.glob("*.xlsx"))
    assert len({path.name.lower() for path in workbook_paths}) == 3 * len(groups)
    for path in workbook_paths:
        with zipfile.ZipFile(path) as archive:
            assert all(
                ElementTree.fromstring(archive.read(name)) is not None
                for name in archive.namelist()
            )
    group_rows = [(1, 2, 1), (1, 3, 2), (2, 2, 3), (2, 3, 4), (3, 2, 5)]
    assert_rows(
        read_workbooks(spark, str(tmp_path), [("n", "int")]),
        [(g, *row) for g in groups for row in group_rows],
    )


def test_workbook_preserves_row_order_across_arrow_batches(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    write_workbooks(spark.range(500), str(tmp_path), [desc("id")])
    header, *records = parse_sheet_rows(
        (tmp_path / "export-00001.xlsx").read_bytes()
    ).values()
    assert (header, records) == (
        ["id"],
        [[str(number)] for number in reversed(range(500))],
    )


def test_non_contiguous_row_numbers_are_rejected(table, tmp_path):
    with pytest.raises(Exception, match="without gaps"):
        write_numbered_workbooks(
            table("place int, v int", (1, 1), (3, 1)), str(tmp_path), "place"
        )


def test_read_workbooks_raises_on_corrupt_file(spark, tmp_path):
    write_workbooks(spark.range(3), str(tmp_path), [asc("id")], records_per_book=2)
    # Simulate a corrupt workbook.
    (tmp_path / "export-00002.xlsx").write_bytes(b"PK cut short")
    with pytest.raises(Exception, match="export-00002.xlsx"):
        read_workbooks(spark, str(tmp_path), [("id", "bigint")]).collect()


def test_read_workbooks_raises_on_missing_file(spark, tmp_path):
    write_workbooks(spark.range(3), str(tmp_path), [asc("id")], records_per_book=2)
    (tmp_path / "export-00001.xlsx").unlink()
    with pytest.raises(Exception, match="export-00001.xlsx"):
        read_workbooks(spark, str(tmp_path), [("id", "bigint")]).collect()


def test_empty_table_exports_no_workbooks(spark, tmp_path):
    assert write_workbooks(spark.range(0), str(tmp_path), [asc("id")]).isEmpty()
    assert read_workbooks(spark, str(tmp_path), [("id", "bigint")]).isEmpty()


@pytest.mark.parametrize("records", [0, MAX_RECORDS + 1])
def test_out_of_range_workbook_sizes_are_rejected(spark, tmp_path, records):
    with pytest.raises(ValueError, match="between 1 and 1048575"):
        write_workbooks(
            spark.range(1), str(tmp_path), [asc("id")], records_per_book=records
        )


def test_staged_tables_are_deleted_on_scope_exit_or_next_iteration(spark):
    def get_staging_folder(staged_df):
        return Location(spark, staged_df.inputFiles()[0].rpartition("/")[0])

    stager = storage.IterationStager(spark)
    with storage.staging_scope():
        scoped_df = storage.stage_table(spark.range(2))
        iteration_df = stager.stage(scoped_df)
        scoped_folder = get_staging_folder(scoped_df)
        iteration_folder = get_staging_folder(iteration_df)
    assert not scoped_folder.exists() and iteration_folder.exists()
    assert stager.stage(iteration_df).count() == 2 and not iteration_folder.exists()
