"""Builders for small synthetic test DataFrames and files."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[Sequence[Any] | Mapping[str, Any]]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def rental(site: int | None, **changes: Any) -> dict[str, Any]:
    """Build a rental record that passes the report's filters by default. `changes` overrides fields."""
    defaults = {
        "market_place": "East",
        "product_code": "P1",
        "equipment_rental_payment_month": "30",
    }
    return {"customer_site_id": site, **defaults, **changes}


def make_bill(row_no: int, **changes: Any) -> dict[str, Any]:
    """Build a bill that arrives on time and passes the report's filters by default. `changes` overrides fields."""
    defaults = {
        "patient_id": 1,
        "province": "Coast",
        "hospital": "H1",
        "age_range_id": 2,
        "bill_amount": "1,500",
    }
    timestamps = {
        "billed_at": datetime(2024, 3, 1),
        "received_at": datetime(2024, 3, 2),
    }
    return {"row_no": row_no, "bill_id": row_no, **defaults, **timestamps, **changes}


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order, or from mappings whose missing columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_table(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_files(directory: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def make_parquet_bytes(columns: Mapping[str, Sequence[Any]]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def make_text_row(row_number: int, *texts: str) -> str:
    cells = "".join(
        make_text_cell(f"{letter}{row_number}", text)
        for letter, text in zip("ABCDEFGH", texts)
    )
    return f'<row r="{row_number}">{cells}</row>'


def make_raw_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook from raw XML. The first sheet is stored second, and the other holds dummy data."""
    sheet_template = (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    parts = {
        "_rels/.rels": (
            f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">'
            f'<Relationship Id="book" Type="{_DOCUMENT_RELATIONSHIPS_NS}/officeDocument" Target="/xl/workbook.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}"><sheets><sheet name="Data" sheetId="2" r:id="b"/>'
            '<sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">'
            f'<Relationship Id="a" Type="{_DOCUMENT_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_DOCUMENT_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_DOCUMENT_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": sheet_template.format(make_text_row(1, "decoy")),
        "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()
