import pytest

from tallyband.cli import main
from tallyband.sources.catalog import SCHEMAS
from tests import examples
from tests.building import make_bill, rental, write_files, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to a test input path under `tmp_path` and returns stdout."""
    write_files(tmp_path, {**examples.CSV_FILES, "drop/a.csv": examples.BILLS_CSV})
    write_parquet(
        tmp_path / "bills.parquet",
        SCHEMAS["bills"],
        [make_bill(1), make_bill(2, bill_amount="-12")],
    )
    write_parquet(tmp_path / "rentals.parquet", SCHEMAS["rentals"], [rental(1)] * 3)

    def run_command(command_line):
        main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in f"{command_line} --output @out".split()
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("line", "printed", "written"),
    [
        (
            "report rental @rentals.csv @segments.csv --workbooks",
            "6 or more",
            "rental/latest/_workbooks",
        ),
        (
            "report billing @bills.csv @ages.csv --split-csv --csv-option encoding utf-8",
            "Uplands",
            "billing/latest",
        ),
        (
            "release @bills.csv @ages.csv --max-bad-percent 50",
            "published",
            "billing/release_log",
        ),
        ("report-from-files billing @drop @ages.csv", "Uplands", "billing/versions"),
        (
            "run may --report billing @bills.csv @ages.csv",
            "grand_total",
            "run_log/run_name=may/billing.json",
        ),
        ("audit billing @drop", "accepted", "file_audit"),
        ("ingest billing @drop", "12500.0", "records"),
        ("validate @rentals.csv @segments.csv", "unknown_product", "valid_rentals"),
        (
            "backfill @bills.parquet @ages.csv --month 2024-03",
            "Coast",
            "monthly_billing/billing_month=2024-03-01",
        ),
        ("load-rentals @rentals.csv @segments.csv --load-no 1", "3-5", "site_units"),
        ("load-bills @bills.parquet --load-no 1", "times_sent", "ledger"),
        (
            "export @bills.csv --order-by PatientID --records-per-book 5",
            "book_no",
            "export-00003.xlsx",
        ),
        (
            "stream band-alerts @rentals.parquet --lookup @segments.csv",
            "3-5",
            "band_alerts",
        ),
        ("watch billing @drop", "Uplands", "file_log"),
        ("query refunds @", "-12.0", ""),
    ],
)
def test_commands_print_and_write_results(run, tmp_path, line, printed, written):
    assert printed in run(line)
    assert (tmp_path / "out" / written).exists()


def test_recover_prints_intact_report(run):
    run("report billing @bills.csv @ages.csv --show 0")
    assert "Grand Total" in run("recover billing")


def test_loaded_table_can_be_compacted(run):
    run("load-bills @bills.parquet --load-no 1 --show 0")
    assert "-12.0" in run("compact ledger --rows-per-file 1")


def test_changes_prints_diff_between_runs(run):
    run("report billing @bills.csv @ages.csv --show 0")
    run("report billing @bills.parquet @ages.csv --show 0")
    assert "removed" in run("changes billing")


@pytest.mark.parametrize(
    "line", ["report payroll @a.csv @b.csv", "stream band-alerts @rentals.parquet"]
)
def test_rejects_invalid_commands(run, line):
    with pytest.raises(SystemExit):
        run(line)
