"""Compare queries over the sample drop folders with the plain-Python reference reader."""

import csv
import io
import shutil
from collections import Counter

import pytest

from tallyband.operators import to_numeric
from tallyband.queries import billing_reports, files, rental_reports, streamed
from tallyband.sources.catalog import SCHEMAS
from tests.building import write_parquet
from tests.compare import assert_matches_sql, assert_rows
from tests.plain_files import (
    amount,
    normalize_column_name,
    flag,
    read_reference_files,
    whole,
)

PAYMENT_COLUMN = "Equipment_Rental_Payment_Month"


@pytest.fixture(scope="module")
def folder(data_root):
    """Return the path of the largest sample, the only one that contains every kind of invalid file."""
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda query: query(spark, str(folder))


@pytest.fixture(scope="module")
def rental_files(folder):
    return read_reference_files(
        folder / "rental_files.parquet",
        ["MARKET_PLACE", "Customer_Site_ID", "Product_Code", PAYMENT_COLUMN],
    )


@pytest.fixture(scope="module")
def bill_files(folder):
    required_columns = ["PatientID", "Province", "Hospital", "AgeRangeID", "BillAmount"]
    return read_reference_files(folder / "bill_files.parquet", required_columns)


def records(reference_files, file_format=None):
    matching_files = [
        file for file in reference_files if file_format in (None, file.format)
    ]
    return [
        (file, row_number, record.get)
        for file in matching_files
        for row_number, record in file.records.items()
    ]


def parse_rental_record(get_cell):
    return (
        get_cell("MARKET_PLACE"),
        whole(get_cell("Customer_Site_ID")),
        get_cell("Product_Code"),
    )


def parse_bill_record(get_cell):
    ids = whole(get_cell("PatientID")), whole(get_cell("AgeRangeID"))
    return (
        ids[0],
        get_cell("Province"),
        get_cell("Hospital"),
        ids[1],
        amount(get_cell("BillAmount")),
    )


def test_rental_csv_records(run, rental_files):
    expected = [
        (
            file.name,
            *parse_rental_record(get_cell),
            get_cell(PAYMENT_COLUMN),
            flag(get_cell("Auto_Renew")),
            get_cell("Start_Date"),
            get_cell("Remark"),
        )
        for file, _, get_cell in records(rental_files, "csv")
    ]
    assert_rows(run(files.rental_csv_records), expected)


def test_rental_parquet_records(run, rental_files):
    parquet_records = records(rental_files, "parquet")
    expected = [
        (
            file.name,
            *parse_rental_record(get_cell),
            get_cell(PAYMENT_COLUMN),
            get_cell("Auto_Renew"),
        )
        for file, _, get_cell in parquet_records
    ]
    assert_rows(run(files.rental_parquet_records), expected)


def test_rental_file_records(run, rental_files):
    """The payment is compared as a number, since workbooks and Parquet files may store it as one."""

    def parse_optional_fields(get_cell):
        auto_renew = get_cell("Auto_Renew")
        start_date = get_cell("Start_Date")
        return (
            flag(None if auto_renew is None else str(auto_renew)),
            None if start_date is None else str(start_date),
            get_cell("Remark"),
        )

    expected = [
        (
            file.name,
            file.format,
            *parse_rental_record(get_cell),
            amount(get_cell(PAYMENT_COLUMN)),
            *parse_optional_fields(get_cell),
        )
        for file, _, get_cell in records(rental_files)
    ]
    assert_rows(to_numeric(run(files.rental_file_records), "payment_text"), expected)


def test_bill_workbook_records(run, bill_files):
    expected = [
        (
            file.name,
            row_number,
            *parse_bill_record(get_cell),
            flag(get_cell("Insured_Y_N")),
            get_cell("Ward_Note"),
        )
        for file, row_number, get_cell in records(bill_files, "xlsx")
    ]
    assert_rows(run(files.bill_workbook_records), expected)


def test_ingested_bills(run, bill_files):
    expected = [
        (
            file.name,
            file.format,
            file.arrived_at.date().replace(day=1),
            *parse_bill_record(get_cell),
        )
        for file, _, get_cell in records(bill_files)
    ]
    assert_rows(run(files.ingested_bills), expected)


def test_legacy_bill_records(run, bill_files):
    expected = []
    for file in (file for file in bill_files if file.name.startswith("legacy/")):
        for row in list(
            csv.reader(
                io.StringIO(file.content.decode("latin-1"), newline=""), delimiter=";"
            )
        )[3:]:
            patient_id, province, hospital, age_range_id, amount_text = (
                None if cell in ("", "-") else cell for cell in row
            )
            bill_amount = amount(str(amount_text).replace(".", "").replace(",", "."))
            expected.append(
                (
                    file.name,
                    whole(patient_id),
                    province,
                    hospital,
                    whole(age_range_id),
                    bill_amount,
                )
            )
    assert expected
    assert_rows(run(files.legacy_bill_records), expected)


def test_bill_csv_column_types(run, bill_files):
    def infer_column_type(cells):
        if cells and all(flag(cell) is not None for cell in cells):
            return "boolean"
        if cells and all(whole(cell) is not None for cell in cells):
            return "bigint"
        return (
            "double"
            if all("," not in cell and amount(cell) is not None for cell in cells)
            else "string"
        )

    expected = []
    for file in (
        file for file in bill_files if (file.format, file.status) == ("csv", "accepted")
    ):
        for position, name in enumerate(
            map(normalize_column_name, file.header), start=1
        ):
            cells = [
                record[name]
                for record in file.records.values()
                if record.get(name) is not None
            ]
            expected.append(
                (
                    file.name,
                    position,
                    name,
                    infer_column_type(cells),
                    len(cells),
                    len(file.records) - len(cells),
                )
            )
    assert_rows(run(files.bill_csv_column_types), expected)


def test_rental_header_spellings(run, rental_files):
    file_counts = Counter()
    collision_counts = Counter()
    for file in rental_files:
        normalized_counts = Counter(
            normalize_column_name(name).lower() for name in file.header
        )
        file_counts.update(set(file.header))
        collision_counts.update(
            {
                name
                for name in file.header
                if normalized_counts[normalize_column_name(name).lower()] > 1
            }
        )
    assert collision_counts
    assert_rows(
        run(files.rental_header_spellings),
        [
            (
                name,
                normalize_column_name(name),
                file_counts[name],
                collision_counts[name],
            )
            for name in file_counts
        ],
    )


def test_rental_file_audit(run, rental_files):
    expected, first_file_by_content = [], {}
    for file in sorted(rental_files, key=lambda file: (file.arrived_at, file.name)):
        record_count = len(file.records) if file.status == "accepted" else None
        expected.append(
            (
                file.name,
                file.format,
                file.status,
                record_count,
                first_file_by_content.get(file.content),
            )
        )
        first_file_by_content.setdefault(file.content, file.name)
    assert len({file.status for file in rental_files}) == 5
    assert_rows(run(files.rental_file_audit), expected)


def test_streamed_rental_records(run, rental_files):
    deduplicated_files = {
        file.content: file for file in rental_files if file.status == "accepted"
    }.values()
    expected = [
        (*parse_rental_record(get_cell), amount(get_cell(PAYMENT_COLUMN)))
        for *_, get_cell in records(deduplicated_files)
    ]
    assert_rows(run(streamed.streamed_rental_records), expected)


def test_delivered_rentals_report(run, rental_files, folder, tmp_path):
    schema = "market_place string, customer_site_id bigint, product_code string, equipment_rental_payment_month string"
    rentals = [
        (*parse_rental_record(get_cell), get_cell(PAYMENT_COLUMN))
        for *_, get_cell in records(rental_files)
    ]
    write_parquet(tmp_path / "rentals.parquet", schema, rentals)
    shutil.copy(folder / "product_segments.parquet", tmp_path)
    assert_matches_sql(
        run(files.delivered_rentals_report),
        rental_reports.PUBLISHED_RENTAL_REPORT_SQL,
        tmp_path,
    )


def test_delivered_bills_report(run, bill_files, folder, tmp_path):
    bills = [
        {
            "province": get_cell("Province"),
            "age_range_id": whole(get_cell("AgeRangeID")),
            "bill_amount": get_cell("BillAmount"),
        }
        for *_, get_cell in records(bill_files)
    ]
    write_parquet(tmp_path / "bills.parquet", SCHEMAS["bills"], bills)
    shutil.copy(folder / "age_ranges.parquet", tmp_path)
    assert_matches_sql(
        run(files.delivered_bills_report),
        billing_reports.PUBLISHED_BILLING_REPORT_SQL,
        tmp_path,
    )
