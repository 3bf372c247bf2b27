from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyband.functions.bands import Bands
from tallyband.jobs.backfill import backfill_months, rewrite_month
from tallyband.jobs.intake import ingest_folder, validate_rentals
from tallyband.jobs.loads import (
    bill_ledger,
    merge_rental_load,
    site_units_table,
    upsert_bill_load,
)
from tallyband.jobs.release import release_billing_report
from tallyband.jobs.reports import (
    latest_changes,
    create_report_publisher,
    run_report,
    run_report_from_files,
    run_reports,
)
from tallyband.plans.billing import BILLING_LAYOUT, billing_report
from tallyband.plans.billing_audits import reconciliation
from tallyband.plans.rentals import rental_report
from tallyband.queries.billing_reports import billing_sheet
from tallyband.queries.rental_reports import rental_sheet
from tallyband.sinks.publishing import Publisher
from tallyband.sources import inputs as named_inputs
from tallyband.sources.catalog import BILL_FIELDS, SCHEMAS, load_tables
from tallyband.sources.inputs import read_table
from tests import examples
from tests.building import make_bill, rental, write_files
from tests.compare import assert_rows, collect_rows
from tests.plain_files import parse_sheet_rows


@pytest.fixture
def inputs(tmp_path):
    return write_files(tmp_path / "in", examples.CSV_FILES)


@pytest.mark.parametrize("name", examples.EXPECTED_REPORTS)
def test_reports_match_hand_computed_results(spark, inputs, tmp_path, name):
    header, expected_rows = examples.EXPECTED_REPORTS[name]
    report = run_report(
        spark, name, examples.INPUT_FILES[name], tmp_path, input_folder=inputs
    )
    assert report.columns == ["line_no", *header]
    assert_rows(report, examples.add_row_numbers(expected_rows))
    publisher = create_report_publisher(spark, name, tmp_path)
    assert_rows(
        publisher.read_version(*publisher.versions()),
        examples.add_row_numbers(expected_rows),
    )


@pytest.mark.parametrize("name", examples.EXPECTED_REPORTS)
def test_reports_from_drop_folder_include_workbooks(spark, inputs, tmp_path, name):
    (header, expected_rows), (fact_file, lookup_file) = (
        examples.EXPECTED_REPORTS[name],
        examples.INPUT_FILES[name],
    )
    folder = write_files(
        tmp_path / "drop",
        {
            "may/a.csv": examples.CSV_FILES[fact_file],
            "a.txt": b"notes",
            "empty.csv": b"",
        },
    )
    report = run_report_from_files(
        spark, name, folder, f"{inputs}/{lookup_file}", tmp_path
    )
    assert_rows(report, examples.add_row_numbers(expected_rows))

    rejected_df = spark.read.parquet(str(tmp_path / name / "rejected_files")).select(
        "file_name", "status"
    )
    assert_rows(rejected_df, [("a.txt", "unsupported"), ("empty.csv", "unreadable")])
    workbook_paths = sorted((tmp_path / name).rglob("*.xlsx"))
    assert [path.relative_to(tmp_path / name).parts[0] for path in workbook_paths] == [
        "latest",
        "versions",
    ]
    for path in workbook_paths:
        assert list(parse_sheet_rows(path.read_bytes()).values()) == [
            list(map(str, row)) for row in [header, *expected_rows]
        ]


@pytest.mark.parametrize(
    ("name", "names", "message"),
    [
        ("rental", ["rentals.csv"], "two different inputs"),
        ("rental", ["rentals.csv", "rentals.csv"], "two different inputs"),
        ("rental", ["segments.csv", "rentals.csv"], "Missing columns"),
        ("billing", ["bills.csv", "segments.csv"], "Missing columns"),
        ("payroll", ["bills.csv", "ages.csv"], "Unknown report"),
    ],
)
def test_run_with_invalid_arguments_writes_no_output(
    spark, inputs, tmp_path, name, names, message
):
    with pytest.raises(ValueError, match=message):
        run_report(spark, name, names, tmp_path / "out", input_folder=inputs)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", examples.EXPECTED_REPORTS)
def test_header_only_csv_gives_zero_grand_total(spark, inputs, tmp_path, name):
    fact_file, lookup_file = examples.INPUT_FILES[name]
    write_files(tmp_path, {"header.csv": examples.CSV_FILES[fact_file].splitlines()[0]})
    ((*labels, total),) = run_report(
        spark, name, [tmp_path / "header.csv", f"{inputs}/{lookup_file}"], tmp_path
    ).collect()
    assert (*labels[:3], total) == (1, "Grand Total", "Total", 0)


def test_report_is_not_published_when_csv_record_has_extra_fields(
    spark, inputs, tmp_path
):
    write_files(
        tmp_path,
        {
            "long.csv": b"PatientID,Province,Hospital,AgeRangeID,BillAmount\n2,ON,H,1,7,500\n"
        },
    )
    with pytest.raises(
        Exception, match="long.csv: a record has more cells than the header"
    ):
        run_report(
            spark,
            "billing",
            [tmp_path / "long.csv", f"{inputs}/ages.csv"],
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_report_reads_csv_facts_in_single_pass_regardless_of_id_format(
    spark, tmp_path, monkeypatch
):
    header = (
        b"MARKET PLACE,Customer Site ID,Product Code,Equipment Rental Payment/Month\r\n"
    )
    rentals_csv = (
        header
        + b"East,118,1,30\nEast,118.0,01,30\r\nEast, 118,1.0,30\nEast,S-1,1,30\r\nEast,S-1,x,30\n"
    )
    write_files(
        tmp_path,
        {
            "facts.csv": rentals_csv,
            "codes.csv": b"Product Code,Segment\n1,Seg 1-3\n,Seg 4-6\n",
        },
    )
    inferred_columns = []
    infer_types = named_inputs.infer_types
    monkeypatch.setattr(
        named_inputs,
        "infer_types",
        lambda df: inferred_columns.append(df.columns) or infer_types(df),
    )
    report = run_report(
        spark,
        "rental",
        ["facts.csv", "codes.csv"],
        tmp_path,
        input_folder=str(tmp_path),
    )
    assert_rows(
        report.filter("line_no < 3"),
        [(1, "East", "1-2", 1, 0, 1), (2, "East", "3-5", 1, 0, 1)],
    )
    assert inferred_columns == [["Product Code", "Segment"]]


def test_drafts_failing_quality_checks_are_not_published(
    spark, table, age_ranges, tmp_path
):
    def release(valid_count, invalid_count):
        rows = [
            *map(make_bill, range(valid_count)),
            *(make_bill(-1, bill_amount="pending") for _ in range(invalid_count)),
        ]
        return release_billing_report(
            table(SCHEMAS["bills"], *rows), age_ranges, tmp_path
        )

    *_, release_log = (
        release(*counts) for counts in [(0, 1), (10, 0), (17, 2), (8, 0), (9, 1)]
    )
    expected = [
        (1, 1, 1, 0, "empty", 0, None),
        (2, 10, 0, 10, "published", 1, 10),
        (3, 19, 2, 17, "unparsable", 1, 10),
        (4, 8, 0, 8, "shrunk", 1, 10),
        (5, 10, 1, 9, "published", 2, 9),
    ]
    assert_rows(release_log, expected)


def test_latest_changes_compares_two_most_recent_versions(
    spark, table, segments, tmp_path
):
    def publish(*markets):
        rentals = table(
            SCHEMAS["rentals"],
            *(
                rental(site_id, market_place=name)
                for site_id, name in enumerate(markets)
            ),
        )
        create_report_publisher(spark, "rental", tmp_path).save_version(
            rental_report(rentals, segments)
        )

    publish("oldest")
    with pytest.raises(FileNotFoundError, match="fewer than two"):
        latest_changes(spark, "rental", tmp_path)
    publish("same", "gone", "Grand Total")
    publish("same", "new", "Grand Total", "Grand Total")
    changes = latest_changes(spark, "rental", tmp_path).select(
        "MARKET_PLACE", "change_kind", "new_Grand_Total"
    )
    assert_rows(
        changes,
        [("gone", "removed", None), ("new", "added", 1), ("Grand Total", "changed", 2)],
    )


def test_marketplace_named_grand_total_is_treated_as_regular_group(
    table, segments, as_if_large
):
    rentals = table(
        SCHEMAS["rentals"],
        *(rental(1, market_place=name) for name in ["a", "Grand Total", "", "Z"]),
    )
    report_rows = collect_rows(
        rental_report(rentals, segments).select(
            "line_no", "MARKET_PLACE", "Grand_Total"
        )
    )
    group_rows = [
        (name, 1)
        for name in ["", "Grand Total", "Z", "a"]
        for _ in ("detail", "subtotal")
    ]
    assert report_rows == examples.add_row_numbers([*group_rows, ("Grand Total", 4)])


def test_duplicate_and_null_lookup_keys_are_counted(table):
    rentals = table(
        SCHEMAS["rentals"], rental(1, product_code=None), rental(1, product_code=None)
    )
    lookup = table(
        SCHEMAS["product_segments"],
        *((None, name) for name in ["Seg 1-3", "Seg 1-3", "Seg 4-6", "Other"]),
    )
    assert collect_rows(rental_report(rentals, lookup))[:2] == [
        (1, "East", "1-2", 0, 1, 1),
        (2, "East", "3-5", 1, 0, 1),
    ]


def test_threshold_bands_and_columns_are_configurable(table, age_ranges):
    bills = table(
        SCHEMAS["bills"],
        make_bill(1, bill_amount="5"),
        make_bill(2, bill_amount="5000.5"),
    )
    layout = replace(
        BILLING_LAYOUT,
        bands=Bands([(0, 10)], ["small"], "large"),
        headings={"Adult": "grown ups"},
    )
    report = billing_report(bills, age_ranges, min_amount=0, layout=layout)
    assert report.columns[3:] == ["grown ups", "Grand_Total"]
    assert collect_rows(report)[:2] == [
        (1, "Coast", "large", 1, 1),
        (2, "Coast", "small", 1, 1),
    ]


def test_sheets_match_report_rows_in_order_with_display_headers(spark, data_dir):
    rentals, lookup, bills, ages = load_tables(
        spark, data_dir, "rentals", "product_segments", "bills", "age_ranges"
    )
    sheet = rental_sheet(spark, data_dir)
    assert sheet.columns == [
        "MARKET_PLACE",
        "Category",
        "Seg 1-3",
        "Seg 4-6",
        "Grand_Total",
    ]
    assert examples.add_row_numbers(collect_rows(sheet)) == collect_rows(
        rental_report(rentals, lookup)
    )
    assert examples.add_row_numbers(
        collect_rows(billing_sheet(spark, data_dir))
    ) == collect_rows(billing_report(bills, ages))


def test_reconciliation_matches_report_subtotals(spark, data_dir):
    tables = load_tables(spark, data_dir, "bills", "age_ranges")
    report_rows = billing_report(*tables).collect()[:-1]
    reconciled_df = (
        reconciliation(*tables)
        .filter(col("report_total") > 0)
        .select("province", "report_total")
    )
    assert_rows(
        reconciled_df,
        [
            (row.Province, row.Grand_Total)
            for row in report_rows
            if row.Bill_Amt_Cat == "Total"
        ],
    )


@pytest.mark.parametrize("step", ["save_version", "save_latest", "versions"])
def test_interrupted_run_resumes_without_publishing_twice(
    spark, inputs, tmp_path, monkeypatch, step
):
    original_method = getattr(Publisher, step)

    def fail_on_second_report(publisher, *args, **kwargs):
        if publisher.output.path.endswith("billing"):
            raise InterruptedError
        return original_method(publisher, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Publisher, step, fail_on_second_report)
        run_reports(
            spark, examples.INPUT_FILES, tmp_path, "May / 1", input_folder=inputs
        )
    run_log = run_reports(
        spark, examples.INPUT_FILES, tmp_path, "May / 1", input_folder=inputs
    )
    assert_rows(
        run_log.drop("version"),
        [("rental", 18, 4, 7, 5, 1), ("billing", 12, 3, 9, 8, 1)],
    )
    for name, (_, expected_rows) in examples.EXPECTED_REPORTS.items():
        assert_rows(
            spark.read.parquet(str(tmp_path / name / "latest")),
            examples.add_row_numbers(expected_rows),
        )


def test_run_validates_all_report_names_before_starting(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="Unknown report"):
        run_reports(
            spark,
            {**examples.INPUT_FILES, "payroll": []},
            tmp_path / "out",
            "run",
            input_folder=inputs,
        )
    assert not (tmp_path / "out").exists()


def test_merged_loads_move_site_into_higher_band(spark, table, segments, tmp_path):
    loads = {
        2: [rental(1), rental(1), rental(2)],
        1: [rental(1), rental(3, product_code="unknown")],
    }
    applied = [
        merge_rental_load(
            table(SCHEMAS["rentals"], *loads[load_no]), segments, load_no, tmp_path
        )
        for load_no in (2, 1, 2)
    ]
    assert applied == [True, True, False]
    expected = [
        ("East", 1, "Seg 1-3", 3, "3-5", 2),
        ("East", 2, "Seg 1-3", 1, "1-2", 2),
    ]
    assert_rows(site_units_table(spark, tmp_path).read(), expected)


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1, 2)])
def test_ledger_upserts_are_independent_of_load_order(spark, table, tmp_path, order):
    later_timestamp = datetime(2024, 6, 1)
    loads = {
        1: [
            make_bill(1, bill_id=7),
            make_bill(9, bill_id=7, received_at=None),
            make_bill(2, bill_id=None),
        ],
        2: [
            make_bill(
                3,
                bill_id=7,
                received_at=later_timestamp,
                province=None,
                bill_amount="waived",
            ),
            make_bill(4, bill_id=None),
        ],
    }
    for load_no in order:
        upsert_bill_load(table(SCHEMAS["bills"], *loads[load_no]), load_no, tmp_path)
    assert_rows(
        bill_ledger(spark, tmp_path).read(), [(7, 3, 1, None, None, later_timestamp, 3)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "bills_without_id")).select(
            "row_no", "load_no"
        ),
        [(2, 1), (4, 2)],
    )


def test_ledger_enforces_declared_schema_on_csv_loads(spark, tmp_path):
    header = b"Bill ID,Row No,PatientID,Province,BillAmount,Received At\n"
    loads = [
        b"",
        b"7,1,5,ON,2000,2024-03-01 10:00:00",
        b'7,2,5,ON,"1,000",2024-03-01 9:00:00',
        b"7,3,5,ON,1,soon",
    ]

    def apply_load(load_no):
        write_files(tmp_path, {f"{load_no}.csv": header + loads[load_no]})
        upsert_bill_load(
            read_table(spark, tmp_path / f"{load_no}.csv"), load_no, tmp_path
        )

    for load_no in range(3):
        apply_load(load_no)
    with pytest.raises(Exception, match="received_at holds soon"):
        apply_load(3)
    assert_rows(
        bill_ledger(spark, tmp_path).read(),
        [(7, 1, 5, "ON", 2000.0, datetime(2024, 3, 1, 10), 2)],
    )


def test_billing_month_is_derived_from_string_timestamps(table, age_ranges, tmp_path):
    bills = table(SCHEMAS["bills"], make_bill(1)).withColumn(
        "billed_at", lit("2024-3-9 9:00:00")
    )
    assert backfill_months(bills, age_ranges, tmp_path).first().billing_month == date(
        2024, 3, 1
    )
    assert rewrite_month(bills, age_ranges, tmp_path, date(2024, 3, 1)).count() == 3


def test_ingestion_is_idempotent(spark, tmp_path):
    folder = write_files(
        tmp_path / "drop", {"a.csv": examples.BILLS_CSV, "b.csv": examples.RENTALS_CSV}
    )
    first_run_rows = collect_rows(ingest_folder(spark, folder, BILL_FIELDS, tmp_path))
    assert len(first_run_rows) == 12
    assert_rows(ingest_folder(spark, folder, BILL_FIELDS, tmp_path), first_run_rows)
    assert len(list((tmp_path / "records").glob("arrival_month=*-01"))) == 1
    (rejected,) = spark.read.parquet(str(tmp_path / "rejected_files")).collect()
    assert rejected.file_name == "b.csv"
    assert (
        rejected.reason == "lacks PatientID, Province, Hospital, AgeRangeID, BillAmount"
    )


def test_quarantining_invalid_rentals_does_not_change_report(spark, data_dir, tmp_path):
    rentals, lookup = load_tables(spark, data_dir, "rentals", "product_segments")
    valid_df, quarantined_df = validate_rentals(rentals, lookup, tmp_path)
    assert quarantined_df.columns == [*rentals.columns, "reason"]
    assert (
        valid_df.unionByName(quarantined_df.drop("reason")).exceptAll(rentals).isEmpty()
    )
    assert collect_rows(rental_report(valid_df, lookup)) == collect_rows(
        rental_report(rentals, lookup)
    )


def test_rewrite_month_preserves_other_partitions(spark, table, age_ranges, tmp_path):
    def make_bills_for_months(*months):
        rows = (
            make_bill(row_no, billed_at=datetime(2024, month, 28))
            for row_no, month in enumerate(months)
        )
        return table(SCHEMAS["bills"], *rows)

    def read_grand_totals():
        totals_df = spark.read.parquet(str(tmp_path / "monthly_billing")).filter(
            "Province = 'Grand Total'"
        )
        return {row.billing_month.month: row.Grand_Total for row in totals_df.collect()}

    backfill_months(make_bills_for_months(1, 2, 12), age_ranges, tmp_path)
    rewrite_month(
        make_bills_for_months(1, 1, 12, 12, 12),
        age_ranges,
        tmp_path,
        date(2024, 12, 31),
    )
    assert read_grand_totals() == {1: 1, 2: 1, 12: 3}
    rewrite_month(make_bills_for_months(1), age_ranges, tmp_path, date(2024, 2, 1))
    backfill_months(make_bills_for_months(1, 1), age_ranges, tmp_path)
    assert read_grand_totals() == {1: 2, 12: 3}
