"""A deliberately simple plain-Python reference reader for input files, used to verify the Spark jobs."""

import csv
import html
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pandas.io.parsers.readers import STR_NA_VALUES


@dataclass
class ReferenceFile:
    name: str
    arrived_at: datetime
    content: bytes
    format: str | None = None
    status: str = "unsupported"
    header: list[str] = field(default_factory=list)
    records: dict[int, dict] = field(default_factory=dict)


def normalize_column_name(name):
    return re.sub("[ /]", "_", name)


def amount(cell):
    text = str(cell).replace(",", "").strip(" \t\n\v\f\r")
    is_number = re.fullmatch(
        r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)",
        text,
        re.IGNORECASE | re.ASCII,
    )
    return float(text) if is_number else None


def whole(cell):
    return (
        int(cell)
        if re.fullmatch(r"\s*[+-]?\d+\s*", str(cell), re.ASCII)
        and -(2**63) <= int(cell) < 2**63
        else None
    )


def flag(cell):
    return {"true": True, "false": False}.get(str(cell).lower())


def parse_sheet_rows(content):
    """Return the first worksheet's rows keyed by row number, using regexes instead of an XML parser."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        parts = {name: workbook.read(name).decode() for name in workbook.namelist()}

    def extract_texts(xml):
        return [
            html.unescape(text) for text in re.findall(r"<t\b[^>]*>([^<]*)</t>", xml)
        ]

    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = extract_texts(parts.get("xl/sharedStrings.xml", ""))
    rows = {}
    cells = re.findall(
        r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>',
        parts[f"xl/{sheet_path}"],
        re.DOTALL,
    )
    for column_letter, row_number, cell_type, body in cells:
        value = (
            extract_texts(body)[0]
            if cell_type == "inlineStr"
            else body.removeprefix("<v>").removesuffix("</v>")
        )
        value = (
            shared_strings[int(value)]
            if cell_type == "s"
            else str(value == "1") if cell_type == "b" else value
        )
        row = rows.setdefault(int(row_number), [])
        row += [None] * (ord(column_letter) - ord("A") - len(row)) + [value]
    return rows


def _rows(file):
    if file.format == "xlsx":
        return parse_sheet_rows(file.content)
    if file.format == "csv":
        rows = [
            row
            for row in csv.reader(
                io.StringIO(file.content.decode("utf-8-sig"), newline="")
            )
            if row
        ]
    else:
        table = pq.read_table(io.BytesIO(file.content))
        rows = [table.column_names, *(list(row.values()) for row in table.to_pylist())]
    return dict(enumerate(rows, start=1))


def _get_file_status(file, required_columns):
    try:
        rows = _rows(file)
        header = rows.pop(1)
    except (KeyError, UnicodeDecodeError, zipfile.BadZipFile, pa.ArrowInvalid):
        return "unreadable"
    if any(len(row) > len(header) for row in rows.values()):
        return "unreadable"
    file.header, column_names = header, [normalize_column_name(name) for name in header]
    if len({name.lower() for name in column_names}) < len(column_names):
        return "name_clash"
    if not set(required_columns) <= set(column_names):
        return "missing_column"
    for row_number, row in rows.items():
        cells = [
            None if file.format != "parquet" and cell in STR_NA_VALUES else cell
            for cell in row
        ]
        file.records[row_number] = dict(zip(column_names, cells))
    return "accepted"


def read_reference_files(
    table_path: Path, required_columns: list[str]
) -> list[ReferenceFile]:
    files = [
        ReferenceFile(row["file_name"], row["arrived_at"], row["content"])
        for row in pq.read_table(table_path).to_pylist()
    ]
    for file in files:
        if file.name.lower().endswith((".csv", ".xlsx", ".parquet")):
            file.format = file.name.lower().rpartition(".")[2]
            file.status = _get_file_status(file, required_columns)
    return files
