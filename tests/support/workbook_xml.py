"""XLSX writer and reader independent of the package, so that its bugs cannot mask each other."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles 1 and 2 are date formats. Style 3 has date tokens only in its quoted literal and colour.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="22"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_xlsx(sheet_data, shared_strings="", properties=""):
    """Build an XLSX file with the given rows in its first sheet, which is stored as sheet2.xml."""

    def build_relationships_xml(*targets):
        relationships = (
            f'<Relationship Id="link{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    def build_sheet_xml(rows_xml):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    members = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{properties}<sheets>'
            '<sheet name="Data" sheetId="2" r:id="link1"/>'
            '<sheet name="About" sheetId="1" r:id="link0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            build_rows_xml([["BookingNo"], ["from the wrong tab"]])
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(sheet_data),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_rows_xml(rows):
    """Serialize rows of strings as sheet XML, dropping None and XML-illegal control characters."""

    def build_cell_xml(cell_ref, text):
        sanitized = re.sub(r"[\x00-\x08\x0b-\x1f]", "", text)
        return (
            f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(sanitized)}</t></is></c>'
        )

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            build_cell_xml(f"{chr(65 + i)}{row_no}", text)
            for i, text in enumerate(row)
            if text is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
        if row
    )


def _get_node_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _get_cell_text(cell, shared_strings):
    cell_type = cell.getAttribute("t")
    value = _get_node_text(cell, "v")
    if cell_type in ("s", "inlineStr"):
        text = (
            shared_strings[int(value)]
            if cell_type == "s"
            else _get_node_text(cell, "t")
        )
        return re.sub(r"_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
    if cell_type:
        return {"b": str(value == "1"), "e": "#N/A"}[cell_type]
    if cell.getAttribute("s") in ("1", "2"):
        timestamp = datetime(1899, 12, 30) + timedelta(days=float(value), seconds=0.5)
        return timestamp.strftime("%Y-%m-%d %H:%M:%S")
    return str(float(value)).removesuffix(".0")


def read_first_sheet(content):
    """Return the first sheet's name and rows ('' for empty cells), or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return None
    sheet_entry = parts["xl/workbook.xml"].getElementsByTagName("sheet")[0]
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet = parts[
        "xl/" + targets[sheet_entry.getAttribute("r:id")].removeprefix("/xl/")
    ]
    strings_xml = parts.get("xl/sharedStrings.xml")
    shared_strings = (
        [_get_node_text(item, "t") for item in strings_xml.getElementsByTagName("si")]
        if strings_xml
        else []
    )
    grid = {}
    for cell in sheet.getElementsByTagName("c"):
        if text := _get_cell_text(cell, shared_strings):
            cell_ref = cell.getAttribute("r")
            grid[int(cell_ref[1:]), ord(cell_ref[0]) - 64] = text
    height, width = (
        max((coords[axis] for coords in grid), default=0) for axis in (0, 1)
    )
    rows = [
        [grid.get((r, c), "") for c in range(1, width + 1)]
        for r in range(1, height + 1)
    ]
    return sheet_entry.getAttribute("name"), rows
