"""Test each streaming job over several micro-batches, injecting one failure between a batch's write and commit."""

import os
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallyband.jobs.intake import audit_folder, ingest_folder
from tallyband.plans.billing import billing_report
from tallyband.plans.rentals import rental_report
from tallyband.sinks.publishing import Publisher
from tallyband.sources.catalog import RENTAL_FIELDS, SCHEMAS
from tallyband.streaming import billing, intake, rentals, runner
from tests.building import make_bill, rental, write_files, write_parquet
from tests.compare import assert_rows, collect_rows


class ParquetStreamSource:
    """A streaming source backed by a Parquet folder. Each call to `deliver` adds one file."""

    def __init__(self, spark, base_dir, name):
        self.spark = spark
        self.folder = base_dir / name
        self.schema = SCHEMAS[name]
        self.numbers = count()
        self.folder.mkdir()

    def deliver(self, *rows):
        write_parquet(self.folder / f"{next(self.numbers)}.parquet", self.schema, rows)

    def stream(self):
        return runner.stream_parquet(
            self.spark, self.folder, self.schema, batch_bytes=1
        )

    def so_far(self):
        return self.spark.read.schema(self.schema).parquet(str(self.folder))


@contextmanager
def fail_before_commit():
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped")

        return original_foreach_batch(writer, process_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        patch.setattr(SparkContext, "applicationId", "stopped-run")
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_streaming_rental_report_updates_site_bands(spark, segments, tmp_path, output):
    source = ParquetStreamSource(spark, tmp_path, "rentals")

    def run():
        return collect_rows(
            rentals.maintain_rental_report(source.stream(), segments, output)
        )

    assert run() == [(1, "Grand Total", "Total", 0, 0, 0)]
    source.deliver(
        rental(1), rental(1), rental(2, market_place="West", product_code="Q1")
    )
    assert run() == collect_rows(rental_report(source.so_far(), segments))
    source.deliver(rental(1), *[rental(3)] * 7)
    with fail_before_commit():
        run()
    source.deliver(rental(None))
    source.deliver(rental(1), rental(3))
    report = run()
    assert report == collect_rows(rental_report(source.so_far(), segments))
    assert [band for _, market, band, *_ in report if market == "East"] == [
        "3-5",
        "6 or more",
        "Total",
    ]


def test_alerts_are_emitted_exactly_once_in_triggering_batch(
    spark, segments, tmp_path, output
):
    source = ParquetStreamSource(spark, tmp_path, "rentals")
    source.deliver(*[rental(1)] * 2, *[rental(2)] * 3)
    with fail_before_commit():
        rentals.emit_band_alerts(source.stream(), segments, output)
    source.deliver(*[rental(1)] * 5, rental(2), rental(3))
    source.deliver(rental(1), *[rental(2)] * 2)
    assert rentals.emit_band_alerts(source.stream(), segments, output).count() == 4
    alerts_df = spark.read.parquet(f"{output}/band_alerts").select(
        "batch_no", "customer_site_id", "new_band"
    )
    assert_rows(
        alerts_df,
        [(0, 2, "3-5"), (1, 1, "3-5"), (1, 1, "6 or more"), (2, 2, "6 or more")],
    )


def test_each_batch_of_bills_publishes_exactly_one_version(
    spark, age_ranges, tmp_path, output
):
    source = ParquetStreamSource(spark, tmp_path, "bills")
    source.deliver(make_bill(1), make_bill(2, bill_amount="7000"))
    with fail_before_commit():
        billing.maintain_billing_report(source.stream(), age_ranges, output)
    source.deliver(
        make_bill(1), make_bill(3, province="Uplands", billed_at=datetime(2001, 1, 1))
    )
    report_df = billing.maintain_billing_report(source.stream(), age_ranges, output)
    assert collect_rows(report_df) == collect_rows(
        billing_report(source.so_far(), age_ranges)
    )
    publisher = Publisher(spark, output)
    assert [publisher.read_version(name).count() for name in publisher.versions()] == [
        4,
        6,
    ]


def test_late_bills_are_detected_from_their_own_timestamps(spark, tmp_path, output):
    source = ParquetStreamSource(spark, tmp_path, "bills")
    deadline = datetime(2024, 3, 8)
    source.deliver(
        make_bill(1, billed_at=datetime(2025, 1, 1)),
        make_bill(2, received_at=deadline + timedelta(microseconds=1)),
    )
    with fail_before_commit():
        billing.maintain_daily_totals(source.stream(), output)
    source.deliver(
        make_bill(3, received_at=deadline),
        make_bill(4, bill_amount="inf"),
        make_bill(5, received_at=None),
    )
    expected = [
        (date(2024, 3, 1), "Coast", 2, 1500.0, 1),
        (date(2025, 1, 1), "Coast", 1, 1500.0, 0),
    ]
    assert_rows(billing.maintain_daily_totals(source.stream(), output), expected)
    assert_rows(spark.read.parquet(f"{output}/late_bills").select("row_no"), [(2,)])


def test_deduplicates_submissions_across_batches_and_keeps_corrections(
    spark, tmp_path, output
):
    source = ParquetStreamSource(spark, tmp_path, "bills")
    billed_at = datetime(2024, 3, 1)
    bill_with_nulls = make_bill(2, billed_at=None, bill_amount=None)
    source.deliver(
        make_bill(1), make_bill(1), bill_with_nulls, make_bill(8, bill_id=None)
    )
    with fail_before_commit():
        billing.write_distinct_submissions(source.stream(), output)
    source.deliver(
        make_bill(1, bill_amount="1500"), bill_with_nulls, make_bill(9, bill_id=None)
    )
    source.deliver(make_bill(1), make_bill(1, bill_amount="1500"))
    expected = [(1, billed_at, "1,500"), (1, billed_at, "1500"), (2, None, None)]
    assert_rows(billing.write_distinct_submissions(source.stream(), output), expected)
    assert_rows(
        spark.read.parquet(f"{output}/bills_without_id").select("row_no"), [(8,), (9,)]
    )


def test_watch_folder_deduplicates_files_by_content(spark, tmp_path, output):
    def run():
        return intake.watch_folder(spark, str(tmp_path / "drop"), RENTAL_FIELDS, output)

    header = (
        b"MARKET PLACE,Customer Site ID,Product Code,Equipment Rental Payment/Month\n"
    )
    east_csv = header + b"East,1,P1,30\n" * 2
    west_csv = header + b"West,2,P1,30\n"
    write_files(
        tmp_path / "drop",
        {"a.csv": east_csv, "a copy.csv": east_csv, "b.txt": west_csv},
    )
    assert run().count() == 2
    write_files(
        tmp_path / "drop",
        {"a again.csv": east_csv, "b.csv": west_csv, "c.csv": b"other\n"},
    )
    with fail_before_commit():
        run()
    assert_rows(
        run().select("market_place", "customer_site_id"),
        [("East", 1), ("East", 1), ("West", 2)],
    )
    status_counts_df = (
        spark.read.parquet(f"{output}/file_log").groupBy("status").count()
    )
    assert_rows(
        status_counts_df,
        [("accepted", 2), ("copy", 2), ("unsupported", 1), ("missing_column", 1)],
    )


def test_batch_and_streaming_assign_same_status_to_each_file(spark, tmp_path, output):
    header = (
        b"MARKET PLACE,Customer Site ID,Product Code,Equipment Rental Payment/Month\n"
    )
    names = ["a.csv", "_b.csv", ".c.csv", "_late/d.csv"]
    files = {
        name: header + b"East,%d,P1,30\n" % site_id
        for site_id, name in enumerate(names)
    }
    folder = write_files(tmp_path / "drop", {**files, "empty.csv": b""})
    expected_statuses = [
        *((name, "accepted") for name in names),
        ("empty.csv", "unreadable"),
    ]
    expected_sites = [(site_id,) for site_id in range(len(names))]

    ingested_df = intake.watch_folder(
        spark, folder, RENTAL_FIELDS, output, batch_bytes=3 * len(files["a.csv"])
    )
    assert_rows(ingested_df.select("customer_site_id"), expected_sites)
    assert_rows(
        spark.read.parquet(f"{output}/file_log").select("file_name", "status"),
        expected_statuses,
    )
    assert_rows(
        ingest_folder(spark, folder, RENTAL_FIELDS, tmp_path / "batch").select(
            "customer_site_id"
        ),
        expected_sites,
    )
    assert_rows(
        audit_folder(spark, folder, RENTAL_FIELDS, tmp_path / "batch").select(
            "file_name", "status"
        ),
        expected_statuses,
    )


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path, output):
    source = ParquetStreamSource(spark, tmp_path, "bills")
    source.deliver(make_bill(1))
    billing.write_distinct_submissions(source.stream(), output)
    source.deliver(make_bill(2))
    old_timestamp = datetime(2020, 1, 1).timestamp()
    os.utime(source.folder / "1.parquet", (old_timestamp, old_timestamp))
    assert_rows(
        billing.write_distinct_submissions(source.stream(), output).select("bill_id"),
        [(1,), (2,)],
    )


def test_use_rocksdb_state_store_restores_session_config(spark):
    with runner.use_rocksdb_state_store(spark):
        assert all(
            spark.conf.get(key) == value
            for key, value in runner.ROCKSDB_STATE_SETTINGS.items()
        )
    assert all(
        spark.conf.get(key, None) is None for key in runner.ROCKSDB_STATE_SETTINGS
    )


def test_local_mode_uses_one_state_partition_per_core_unless_overridden(spark):
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    session.conf.unset(partitions_key)
    with runner.use_rocksdb_state_store(session):
        assert (
            int(session.conf.get(partitions_key))
            == spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(partitions_key, None) is None
    session.conf.set(partitions_key, "77")
    with runner.use_rocksdb_state_store(session):
        assert session.conf.get(partitions_key) == "77"
