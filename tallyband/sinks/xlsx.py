"""Build unstyled, single-sheet workbooks. Spark expressions render the row XML, and Python only zips it."""

import io
import re
import zipfile
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, isnan, lit, replace, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from tallyband.functions.names import col

# The static parts of an Office Open XML package with a single worksheet.
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}

# Matches characters that XML forbids or normalizes, and underscores that would be read as starting an escape sequence.
# The markup contains none of these, so escaping can be applied to fully rendered rows.
_ESCAPE_PATTERN = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# The number of significant digits that spreadsheet applications preserve.
_MAX_EXACT_DIGITS = 15


def _column_letters(column_no: int) -> str:
    letters = ""
    while column_no:
        column_no, remainder = divmod(column_no - 1, 26)
        letters = chr(ord("A") + remainder) + letters
    return letters


def _concat_parts(*parts: str | Column) -> Column:
    return concat(*map(lit, parts))


def _render_text_content(text: Column) -> Column:
    for character, entity in _XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return _concat_parts(
        ' t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>"
    )


def _render_cell_content(value: Column, data_type: DataType) -> Column:
    """Render the XML that follows the cell reference, or null for a missing value.

    Dates and values that a numeric cell cannot preserve, such as long IDs or infinity, are written as text.
    """
    if isinstance(data_type, BooleanType):
        return _concat_parts(' t="b"><v>', value.cast("int"), "</v></c>")
    text = value.cast("string")
    if not isinstance(data_type, NumericType):
        return _render_text_content(text)
    is_float = isinstance(data_type, (DoubleType, FloatType))
    limit = (
        float("inf")
        if is_float
        else 10.0 ** (_MAX_EXACT_DIGITS - getattr(data_type, "scale", 0))
    )
    magnitude = F.abs(value.cast("double"))
    return when(magnitude < limit, _concat_parts("><v>", text, "</v></c>")).when(
        ~isnan(magnitude), _render_text_content(text)
    )


def _render_row(row_no: Column, cell_contents: Iterable[Column]) -> Column:
    row_no = row_no.cast("string")
    parts = ['<row r="', row_no, '">']
    for column_no, content in enumerate(cell_contents, start=1):
        parts += [
            f'<c r="{_column_letters(column_no)}',
            row_no,
            '"',
            coalesce(content, lit("/>")),
        ]
    return _concat_parts(*parts, "</row>")


def render_sheet_xml(fields: Sequence[StructField], record_no: Column) -> Column:
    """Render a record as row XML. `record_no` is 1-based per sheet, and the header row is prepended to record 1."""
    header = _render_row(
        lit(1), (_render_text_content(lit(field.name)) for field in fields)
    )
    record = _render_row(
        record_no + 1,
        (_render_cell_content(col(field.name), field.dataType) for field in fields),
    )
    return concat(when(record_no == 1, header).otherwise(""), record)


def build_workbook_bytes(xml_fragments: Iterable[str]) -> bytes:
    """Build an xlsx file from ordered XML fragments produced by `render_sheet_xml`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for path, xml in _STATIC_PARTS.items():
            archive.writestr(path, _XML_DECLARATION + xml)
        with io.TextIOWrapper(
            archive.open(_SHEET_PATH, "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'
            )
            for fragment in xml_fragments:
                sheet.write(
                    _ESCAPE_PATTERN.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", fragment
                    )
                )
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()
