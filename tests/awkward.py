"""Synthetic tables with nulls, empty strings, duplicates, malformed values and a hot key with a third of the rows."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from claimtally.conventions import CLAIMS_ACCOUNT
from tests.builders import with_row_ids, make_tax_id, write_tables

_EDGE_CASE_TAX_IDS = [
    None,
    "",
    "abc",
    "0" * 14,
    make_tax_id(5)[:-1] + "x",
    make_tax_id(6) + "1",
    make_tax_id(7).lstrip("0"),
]
_NAMES = [
    "ALFA SAÚDE",
    "Alfa Saude ",
    "ALFA SAUDI",
    'BETA; "B"\nLTDA',
    "#GAMA\r",
    "",
    "\U0001f3e5",
    "Ａ",
    None,
]
_EDGE_CASE_BALANCES = [
    None,
    "",
    "n/d",
    "1.234,56",
    "1.234",
    "2,675",
    "2,665",
    "1e3",
    " 12,5 ",
    "-3,00",
    "9" * 20,
    "0,00",
]
_EDGE_CASE_ARCHIVES = [
    "0T2025.zip",
    "5T2024.zip",
    "3t2025.zip",
    "x_4T2023.zip",
    "1T2025_b.zip",
    "",
]
_DESCRIPTIONS = [CLAIMS_ACCOUNT, CLAIMS_ACCOUNT.lower(), CLAIMS_ACCOUNT[1:], "", None]
_EDITIONS = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 12, 5), date(2025, 7, 1)]


def _random_registration(rng: Random):
    choices = [
        "701",
        str(rng.randrange(702, 730)),
        "000702",
        " 703 ",
        "000",
        "",
        "N/D",
        None,
    ]
    return rng.choices(choices, [12, 20, 1, 1, 1, 1, 1, 1])[0]


def _random_company(rng: Random) -> tuple:
    valid_tax_id = make_tax_id(rng.randrange(11111110, 11111122), rng.randrange(1, 3))
    cnpj = rng.choices(
        [make_tax_id(7), valid_tax_id, rng.choice(_EDGE_CASE_TAX_IDS)], [3, 5, 2]
    )[0]
    registration = rng.choice([_random_registration(rng), str(rng.randrange(702, 725))])
    name = rng.choice(_NAMES)
    category = rng.choice(["Coop", 'A;"B"', "", None])
    return registration, cnpj, name, category, rng.choice(["SP", "sp", None])


def _random_balance(rng: Random):
    return (
        rng.choice(_EDGE_CASE_BALANCES)
        if rng.random() < 0.3
        else f"{rng.lognormvariate(5, 2):.2f}".replace(".", ",")
    )


def _random_ledger_line(rng: Random) -> tuple:
    year = rng.choice([2024, 2025])
    archive = (
        rng.choice(_EDGE_CASE_ARCHIVES)
        if rng.random() < 0.15
        else f"{rng.randint(1, 4)}T{year}.zip"
    )
    description = rng.choices(_DESCRIPTIONS, [16, 1, 1, 1, 1])[0]
    filed_at = (
        None
        if rng.random() < 0.1
        else datetime(2026, 2, 15) + timedelta(days=rng.randint(-60, 20))
    )
    account_code = rng.choice(["41", "42", "", None])
    return (
        year,
        archive,
        "a.csv",
        _random_registration(rng),
        account_code,
        description,
        _random_balance(rng),
        _random_balance(rng),
        filed_at,
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    ledger = [_random_ledger_line(rng) for _ in range(700)]
    registry = [_random_company(rng) for _ in range(45)]
    listings = (
        (snapshot_date, *(row if rng.random() < 0.8 else _random_company(rng)))
        for snapshot_date in _EDITIONS
        for row in registry[:30]
    )
    snapshots = with_row_ids(listings)
    return write_tables(
        folder,
        ledger_lines=rng.sample(
            with_row_ids(ledger + ledger[:60] + ledger[:10], start=-5), 770
        ),
        company_registry=rng.sample(
            with_row_ids(registry + registry[:5], start=-3), 50
        ),
        registry_snapshots=snapshots + snapshots[:10],
    )
