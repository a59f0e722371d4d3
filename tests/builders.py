"""Builders for small test inputs. All companies, tax IDs and amounts are synthetic."""

import io
import warnings
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from claimtally.conventions import CLAIMS_ACCOUNT
from claimtally.sources.tables import SCHEMAS, schema_ddl

LEDGER_HEADER = ["REG_ANS", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_tax_id(root: int, branch: int = 1) -> str:
    """Build a tax ID with valid check digits."""
    digits = f"{root:08d}{branch:04d}"
    for _ in range(2):
        remainder = (
            sum(
                int(digit) * (2 + position % 8)
                for position, digit in enumerate(reversed(digits))
            )
            % 11
        )
        digits += str(0 if remainder < 2 else 11 - remainder)
    return digits


def make_ledger_line(
    reg_ans,
    closing,
    archive="1T2025.zip",
    *,
    opening="0,00",
    account=CLAIMS_ACCOUNT,
    **overrides,
) -> tuple:
    """Build a ledger line without a row ID."""
    year = overrides.get("year", 2025)
    code = overrides.get("code", "41")
    filed_at = overrides.get("filed_at", datetime(2025, 5, 2))
    return (
        year,
        archive,
        "ledger.csv",
        reg_ans,
        code,
        account,
        opening,
        closing,
        filed_at,
    )


def with_row_ids(rows, start: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def _arrow_table(name: str, rows) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name: str, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_arrow_table(name, rows), schema_ddl(name))


def write_file(path: Path, name: str, rows) -> None:
    """Write rows of the named input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(name, rows), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` and return its path. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_delimited_file(
    records, separator: str = ";", encoding: str = "latin-1"
) -> bytes:
    return "".join(separator.join(record) + "\n" for record in records).encode(encoding)


def make_ledger_csv(*entries: tuple[str, str]) -> bytes:
    """Build a ledger CSV of claims lines from (registration number, closing balance) pairs."""
    return make_delimited_file(
        [
            LEDGER_HEADER,
            *([reg, CLAIMS_ACCOUNT, "0,00", closing] for reg, closing in entries),
        ]
    )


def make_archive(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as ``sheet2.xml``, with an empty ``sheet1.xml`` as a decoy."""

    def make_relationships_xml(*relationships):
        items = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{"".join(items)}</Relationships>'

    sheets_xml = '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Draft" sheetId="1" r:id="a"/>'
    workbook_rels_xml = make_relationships_xml(
        ("a", "worksheet", "worksheets/sheet1.xml"),
        ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
        ("c", "sharedStrings", "sharedStrings.xml"),
    )
    return make_archive(
        (
            "_rels/.rels",
            make_relationships_xml(("a", "officeDocument", "xl/workbook.xml")),
        ),
        (
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        ),
        ("xl/_rels/workbook.xml.rels", workbook_rels_xml),
        (
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        ),
        (
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        ),
        (
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        ),
    )


def text_row(texts) -> str:
    return (
        "<row>"
        + "".join(
            f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in texts
        )
        + "</row>"
    )


def make_workbook(records) -> bytes:
    return make_workbook_from_xml("".join(map(text_row, records)))
