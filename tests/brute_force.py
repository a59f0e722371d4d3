"""Naive Python reference implementations of rules that SQL can't express. They share no code with the library."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from html.parser import HTMLParser
from types import SimpleNamespace
from xml.dom import minidom

import pyarrow.parquet as pq

from tests.builders import make_tax_id

CLAIMS = "Despesas com Eventos / Sinistros"
UNMATCHED = "Registro sem match no cadastro"
LEDGER_COLUMNS = {
    "REG_ANS": [
        "REGISTRO_OPERADORA",
        "REG_ANS",
        "CD_REGISTRO_ANS",
        "REGISTRO_ANS",
        "CD_REG_ANS",
    ],
    "DESCRICAO": ["DESCRICAO"],
    "VL_SALDO_INICIAL": ["VL_SALDO_INICIAL"],
    "VL_SALDO_FINAL": ["VL_SALDO_FINAL"],
}
REGISTRY_COLUMNS = [
    ["REG_ANS", "REGISTRO_ANS", "CD_REGISTRO_ANS", "REGISTRO_OPERADORA"],
    ["CNPJ", "CD_CNPJ"],
    ["Razao_Social", "NM_RAZAO_SOCIAL"],
    ["Modalidade"],
    ["UF"],
]


def load(data_dir, table):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def to_cents(value: Fraction) -> Decimal:
    return Decimal(f"{round(value * 100)}e-2")


def amount(text, whole_digits=16):
    normalized = (text or "").strip(" ").replace(",", ".")
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", normalized
    ):
        return None
    value = to_cents(Fraction(Decimal(normalized)))
    return value if value.copy_abs() < 10**whole_digits else None


def registration_key(text):
    return (text or "").strip(" ").lstrip("0") or None


def tax_key(text):
    digits = re.sub("[^0-9]", "", text or "")
    return digits.zfill(14) if digits else None


def is_valid(tax_id):
    return (
        bool(tax_id)
        and len(set(tax_id)) > 1
        and tax_id == make_tax_id(int(tax_id[:8]), int(tax_id[8:12]))
    )


def parse_period(archive_name, folder_year):
    match = re.search("([0-9])T([0-9]{4})", archive_name)
    return (int(match[1]) or None, int(match[2])) if match else (None, folder_year)


def parse_text_records(text, separator):
    """Header and records, or nothing if the text is unreadable."""
    try:
        records = [
            r
            for r in csv.reader(
                io.StringIO(text, newline=""), delimiter=separator, strict=True
            )
            if r
        ]
    except csv.Error:
        return []
    return records if all(len(record) <= len(records[0]) for record in records) else []


def parse_workbook_records(content):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [sheet_path] = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    records = []
    for row in find_elements(f"xl/{sheet_path}", "row"):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            value = (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "v") + get_text(cell, "t")
            )
            if value:
                cells[ord(cell.getAttribute("r")[0]) - ord("A")] = value
        if cells:
            records.append([cells.get(column, "") for column in range(max(cells) + 1)])
    return records


def select_columns(records, column_aliases):
    """Return ``row_no`` and the requested columns for each record after the header."""
    header = records[0]
    indices = [
        next((header.index(alias) for alias in aliases if alias in header), None)
        for aliases in column_aliases
    ]
    return [
        (row_no, *(dict(enumerate(r)).get(index) or None for index in indices))
        for row_no, r in enumerate(records[1:], 1)
    ]


def read_ledger(name, content):
    suffix = next(
        (suffix for suffix in ("csv", "txt", "xlsx") if name.endswith(f".{suffix}")),
        None,
    )
    ledger = SimpleNamespace(
        format=suffix,
        status="unsupported",
        missing=None,
        records=[],
        rows=[],
        size=len(content),
    )
    if suffix == "xlsx":
        ledger.records = parse_workbook_records(content)
    elif suffix:
        ledger.records = parse_text_records(
            content.decode("latin-1"), ";" if suffix == "csv" else "\t"
        )
    if ledger.records:
        missing = [
            column
            for column, aliases in LEDGER_COLUMNS.items()
            if not set(aliases) & set(ledger.records[0])
        ]
        ledger.status, ledger.missing = (
            ("missing_columns", ", ".join(missing)) if missing else ("ok", None)
        )
        ledger.rows = (
            [] if missing else select_columns(ledger.records, LEDGER_COLUMNS.values())
        )
    elif suffix:
        ledger.status = "unreadable"
    return ledger


def read_archive(content):
    """Return the ledgers keyed by member name, or None if ``content`` is not a valid ZIP file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return {
        name: read_ledger(name, archive.read(name))
        for name in archive.namelist()
        if not name.endswith("/")
    }


def extract_claims(ledger):
    """Yield ``row_no``, the normalized registration number and the expense for each claims record in a ledger."""
    for row_no, registration, description, *balances in ledger.rows:
        if description == CLAIMS:
            opening, closing = map(amount, balances)
            yield row_no, registration_key(registration), (
                None if None in (opening, closing) else closing - opening
            )


def extract_archive_claims(content):
    return [
        (name, *claim)
        for name, ledger in (read_archive(content) or {}).items()
        for claim in extract_claims(ledger)
    ]


def registry_file_rows(files):
    return [
        (file.file_id, *row)
        for file in sorted(files, key=lambda file: file.file_id)
        for row in select_columns(
            parse_text_records(file.file_bytes.decode("utf-8-sig"), ";"),
            REGISTRY_COLUMNS,
        )
    ]


class Registry:
    """In-memory registry of (position, registration number, tax ID, name, category, state) rows, in file order."""

    def __init__(self, rows):
        self.rows = [
            (position, registration_key(reg), tax_key(cnpj), *rest)
            for position, reg, cnpj, *rest in rows
        ]

    def matches(self, registration):
        return [
            (position, reg, cnpj, name)
            for position, reg, cnpj, name, _, _ in self.rows
            if registration and reg == registration
        ]

    def attributes(self, tax_id):
        candidates = (
            (reg, category, state)
            for _, reg, cnpj, _, category, state in self.rows
            if tax_id and cnpj == tax_id
        )
        return tuple(
            UNMATCHED if value is None else value
            for value in next(candidates, (None, None, None))
        )

    def first_by_registration(self):
        return {reg: tuple(record) for _, reg, *record in reversed(self.rows) if reg}


def total(amounts):
    return sum((value for value in amounts if value is not None), Decimal("0.00"))


def consolidate(expense_lines):
    """Compute quarterly totals and means per company from rows ending in (tax ID, name, expense, quarter, year)."""
    valid_rows = [
        row[-5:]
        for row in expense_lines
        if is_valid(row[-5]) and row[-4] is not None and row[-2]
    ]
    result = []
    for key, rows in group_by(
        valid_rows, lambda row: (row[0], row[1], row[3], row[4])
    ).items():
        amounts = [row[2] for row in rows if row[2] is not None]
        result.append(
            (
                *key,
                total(amounts),
                to_cents(Fraction(total(amounts)) / len(amounts)) if amounts else None,
            )
        )
    return result


def latest_per_url(rows, id_column):
    return {
        row.url: row
        for row in sorted(
            rows, key=lambda row: (row.fetched_at, getattr(row, id_column))
        )
    }


def extract_hrefs(page):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            hrefs.extend(
                [value or "" for name, value in attrs if (tag, name) == ("a", "href")][
                    :1
                ]
            )

    AnchorParser().feed(page or "")
    return hrefs


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for row, a in enumerate(source, 1):
        current = [row]
        for column, b in enumerate(target):
            current.append(
                min(
                    previous[column] + (a != b),
                    previous[column + 1] + 1,
                    current[column] + 1,
                )
            )
        previous = current
    return previous[-1]
