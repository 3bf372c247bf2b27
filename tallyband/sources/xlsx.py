"""Read cell values from one sheet of a workbook. Runs on executors; styles and formulas are not interpreted."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_MAX_COLUMNS = 16_384
_READ_CHUNK_BYTES = 2**16


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship target paths of `part`, keyed by both id and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = path
    return paths


def _iter_children(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the children of a part's `tag` element, discarding them once yielded to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while data := stream.read(_READ_CHUNK_BYTES):
            parser.feed(data)
            parent = next(document.iter(tag), [])
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from next(document.iter(tag), [])


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"{letters!r} names no column")
    return number


class _CellReader:
    """Converts the cells of a single workbook to strings."""

    def __init__(self, namespace: str):
        self.shared_texts: list[str] = []
        self._cell, self._value, self._inline, self._run, self._text = (
            namespace + tag for tag in ("c", "v", "is", "r", "t")
        )
        self._columns: dict[str, int] = {}

    def item_text(self, item: Element) -> str:
        """Return a string item's plain text or concatenated rich text runs, ignoring phonetic hints."""
        text = item.findtext(self._text)
        if text is None:
            text = "".join(
                run.findtext(self._text, "") for run in item.findall(self._run)
            )
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline)
            return None if item is None else self.item_text(item)
        value = cell.findtext(self._value)
        if not value or cell_type == "e":
            return None
        if cell_type == "n":
            # Workbooks have a single numeric type, so an integer id may be stored as 118.0 or 1.18E2.
            is_integral_float = (
                not value.lstrip("-").isdigit() and float(value).is_integer()
            )
            return f"{float(value):.0f}" if is_integral_float else value
        if cell_type == "s":
            return self.shared_texts[int(value)]
        return str(value in ("1", "true")) if cell_type == "b" else value

    def row_texts(self, row: Element) -> list[str | None] | None:
        """Return the row's values up to the last non-null one, filling gaps with None, or None if it has no cells."""
        values, column_number = [], 0
        for cell in row.findall(self._cell):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in self._columns:
                self._columns[letters] = _column_number(letters)
            column_number = self._columns[letters] if letters else column_number + 1
            text = self.cell_text(cell)
            if text is not None:
                values += [None] * (column_number - len(values))
                values[column_number - 1] = text
        return values if column_number else None


def iter_sheet_rows(
    content: bytes, sheet: int | str
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and values of each row that has cells. `sheet` is a name or a zero-based tab index."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        namespace = workbook.tag.removesuffix("workbook")
        parts = _read_relationships(archive, workbook_path)
        tabs = workbook.find(f"{namespace}sheets")
        selected_tab = (
            tabs[sheet]
            if isinstance(sheet, int)
            else {tab.get("name"): tab for tab in tabs}[sheet]
        )
        (sheet_path,) = (
            parts[value] for name, value in selected_tab.items() if name.endswith("}id")
        )

        reader = _CellReader(namespace)
        if "sharedStrings" in parts:
            reader.shared_texts += map(
                reader.item_text,
                _iter_children(archive, parts["sharedStrings"], f"{namespace}sst"),
            )
        row_number = 0
        for row in _iter_children(archive, sheet_path, f"{namespace}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            if (values := reader.row_texts(row)) is not None:
                yield row_number, values
