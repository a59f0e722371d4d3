"""Compare the file, archive and listing page jobs with brute-force reference implementations on the sample data."""

import hashlib
import re
from collections import Counter
from itertools import pairwise

import pytest

from claimtally.plans import (
    discovery,
    expenses,
    ingestion,
    maintenance,
    registry,
    reports,
    sql,
    streams,
)
from tests import brute_force as slow
from tests.compare import assert_rows, create_duckdb_connection, read_report_text


@pytest.fixture(scope="module")
def ledgers(data_dir):
    return [
        (file, slow.read_ledger(file.file_name, file.file_bytes))
        for file in slow.load(data_dir, "ledger_files")
    ]


@pytest.fixture(scope="module")
def downloads(data_dir):
    return slow.load(data_dir, "quarter_archives")


@pytest.fixture(scope="module")
def companies(data_dir):
    return slow.Registry(
        sorted(
            tuple(vars(row).values()) for row in slow.load(data_dir, "company_registry")
        )
    )


@pytest.fixture(scope="module")
def newest_companies(data_dir):
    return slow.Registry(
        row[1:]
        for row in slow.registry_file_rows(slow.load(data_dir, "registry_files"))
    )


@pytest.fixture(scope="module")
def links(data_dir):
    pages = slow.latest_per_url(slow.load(data_dir, "listing_pages"), "page_id")
    return {
        url: slow.extract_hrefs(page.html)
        for url, page in pages.items()
        if page.http_status == 200
    }


@pytest.fixture(scope="module")
def years(links):
    years_by_url = {
        url: [
            int(href[:4]) for href in links[url] if re.fullmatch("20[0-9][0-9]/", href)
        ]
        for url in links
    }
    return {
        url: linked_years for url, linked_years in years_by_url.items() if linked_years
    }


@pytest.fixture(scope="module")
def latest_archives(links, years):
    selected = []
    for site, linked_years in years.items():
        folder = f"{site}{max(linked_years)}/"
        names = sorted(
            {href for href in links.get(folder, []) if href.endswith(".zip")},
            reverse=True,
        )
        selected += [
            (
                site,
                rank,
                name,
                folder + name,
                *slow.parse_period(name, max(linked_years)),
            )
            for rank, name in enumerate(names[:3], 1)
        ]
    return selected


@pytest.fixture(scope="module")
def file_expense_lines(ledgers, companies):
    return [
        (
            file.file_id,
            row_no,
            *match,
            expense,
            *slow.parse_period(file.file_name, file.folder_year),
        )
        for file, ledger in ledgers
        for row_no, key, expense in slow.extract_claims(ledger)
        for match in companies.matches(key)
    ]


@pytest.fixture(scope="module")
def archive_expense_lines(downloads, companies):
    return [
        (
            download.archive_id,
            member,
            row_no,
            *match,
            expense,
            *slow.parse_period(download.archive_name, download.folder_year),
        )
        for download in slow.latest_per_url(downloads, "archive_id").values()
        for member, row_no, key, expense in slow.extract_archive_claims(
            download.zip_bytes
        )
        for match in companies.matches(key)
    ]


@pytest.fixture(scope="module")
def summaries(data_dir):
    def parse_int(text):
        return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None

    columns = [
        [name]
        for name in (
            "CNPJ",
            "RazaoSocial",
            "Trimestre",
            "Ano",
            "ValorDespesas",
            "MediaTrimestral",
        )
    ]
    return [
        (
            file.file_id,
            row_no,
            cnpj,
            name,
            parse_int(quarter),
            parse_int(year),
            slow.amount(total, 26),
            slow.amount(mean),
        )
        for file in slow.load(data_dir, "report_files")
        for row_no, cnpj, name, quarter, year, total, mean in slow.select_columns(
            slow.parse_text_records(file.file_bytes.decode("utf-8-sig"), ";"), columns
        )
    ]


@pytest.mark.parametrize(
    ("job", "formats"),
    [
        (ingestion.read_delimited_ledgers, {"csv", "txt"}),
        (ingestion.read_workbook_ledgers, {"xlsx"}),
    ],
)
def test_read_ledgers(spark, data_dir, ledgers, job, formats):
    expected = [
        (file.file_id, *row)
        for file, ledger in ledgers
        if ledger.format in formats
        for row in ledger.rows
    ]
    assert_rows(job(spark, data_dir), expected)


def test_ledger_file_status(spark, data_dir, ledgers):
    expected = [
        (file.file_id, ledger.format, ledger.status, ledger.missing, len(ledger.rows))
        for file, ledger in ledgers
    ]
    assert_rows(ingestion.ledger_file_status(spark, data_dir), expected)


def test_expense_lines_from_files(
    spark, data_dir, ledgers, file_expense_lines, tmp_path
):
    assert_rows(
        ingestion.expense_lines_from_files(spark, data_dir, str(tmp_path)),
        file_expense_lines,
    )
    failed_ids = [
        int(record.split(";")[0])
        for record in read_report_text(tmp_path / "_audit/failed_ledgers").splitlines()[
            1:
        ]
    ]
    assert sorted(failed_ids) == sorted(
        file.file_id for file, ledger in ledgers if ledger.status != "ok"
    )


def test_header_drift_report(spark, data_dir, ledgers):
    def serialize_header(header):
        return "|".join(
            name.replace("\\", "\\\\").replace("|", "\\|") for name in header
        )

    with_header = [(file, ledger) for file, ledger in ledgers if ledger.records]
    expected = []
    for layout, group in slow.group_by(
        with_header, lambda p: (p[1].format, serialize_header(p[1].records[0]))
    ).items():
        names = {name for _, ledger in group for name in ledger.records[0]}
        alias = next(
            (alias for alias in slow.LEDGER_COLUMNS["REG_ANS"] if alias in names), None
        )
        is_usable = any(ledger.status == "ok" for _, ledger in group)
        folder_years = [file.folder_year for file, _ in group]
        expected.append(
            (
                *layout,
                alias,
                is_usable,
                len(group),
                min(folder_years),
                max(folder_years),
            )
        )
    assert_rows(ingestion.header_drift_report(spark, data_dir), expected)


def test_registration_column_candidates(spark, data_dir, ledgers, companies):
    files_missing_key = [
        ledger.records for _, ledger in ledgers if "REG_ANS" in (ledger.missing or "")
    ]
    expected = []
    for name in {name for records in files_missing_key for name in records[0] if name}:
        files_with_column = [
            records for records in files_missing_key if name in records[0]
        ]
        values = [
            value
            for records in files_with_column
            for _, value in slow.select_columns(records, [[name]])
            if value
        ]
        n_matched = sum(
            bool(companies.matches(slow.registration_key(value))) for value in values
        )
        expected.append(
            (
                name,
                len(files_with_column),
                len(values),
                n_matched,
                2 * n_matched > len(values),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(ingestion.registration_column_candidates(spark, data_dir), expected)


def test_ledger_encoding_audit(spark, data_dir, ledgers):
    def profile_encoding(content):
        is_utf8 = content.decode(errors="ignore").encode() == content
        encoding = (
            "latin1"
            if not is_utf8
            else "utf8_bom" if content.startswith(b"\xef\xbb\xbf") else "utf8"
        )
        return (
            "ascii" if content.isascii() else encoding,
            len(content),
            sum(byte > 127 for byte in content),
        )

    expected = [
        (file.file_id, *profile_encoding(file.file_bytes))
        for file, ledger in ledgers
        if ledger.format in ("csv", "txt")
    ]
    assert_rows(ingestion.ledger_encoding_audit(spark, data_dir), expected)


def test_archive_rows_and_member_status(spark, data_dir, downloads):
    archives = {
        download.archive_id: slow.read_archive(download.zip_bytes)
        for download in downloads
    }
    members = [
        (archive_id, name, ledger)
        for archive_id, contents in archives.items()
        for name, ledger in (contents or {}).items()
    ]
    rows = [
        (archive_id, name, *row)
        for archive_id, name, ledger in members
        for row in ledger.rows
    ]
    assert_rows(ingestion.read_archive_ledgers(spark, data_dir), rows)
    status = [
        (archive_id, name, ledger.status, ledger.size, len(ledger.rows))
        for archive_id, name, ledger in members
    ]
    status += [
        (archive_id, None, "bad_archive", None, 0)
        for archive_id, contents in archives.items()
        if contents is None
    ]
    assert_rows(ingestion.archive_member_status(spark, data_dir), status)


def test_expense_lines_from_archives(spark, data_dir, archive_expense_lines):
    assert_rows(
        ingestion.expense_lines_from_archives(spark, data_dir), archive_expense_lines
    )


def test_consolidate_all_deliveries(
    spark, data_dir, file_expense_lines, archive_expense_lines
):
    table_lines = (
        create_duckdb_connection(data_dir)
        .execute(sql.build_statements()["expense_lines"])
        .fetchall()
    )
    expected = slow.consolidate(
        table_lines + file_expense_lines + archive_expense_lines
    )
    assert_rows(expenses.consolidate_all_deliveries(spark, data_dir), expected)


def test_republished_archive_upsert(spark, data_dir, archive_expense_lines):
    assert_rows(
        maintenance.republished_archive_upsert(spark, data_dir),
        slow.consolidate(archive_expense_lines),
    )


def test_stream_archive_ingest(spark, data_dir, downloads):
    expected = set()
    for download in downloads:
        amounts = [
            claim[-1] for claim in slow.extract_archive_claims(download.zip_bytes)
        ]
        is_readable = slow.read_archive(download.zip_bytes) is not None
        expected.add(
            (
                download.url,
                hashlib.sha256(download.zip_bytes).hexdigest(),
                is_readable,
                len(amounts),
                slow.total(amounts),
            )
        )
    assert_rows(streams.stream_archive_ingest(spark, data_dir), expected)


def test_archive_restatements(spark, data_dir, downloads):
    def sum_by_registration(download):
        by_key = slow.group_by(
            slow.extract_archive_claims(download.zip_bytes), lambda claim: claim[2]
        )
        return {
            key: slow.total(claim[3] for claim in claims)
            for key, claims in by_key.items()
            if key
        }

    expected = []
    for url, fetches in slow.group_by(downloads, lambda download: download.url).items():
        for earlier, later in pairwise(
            sorted(fetches, key=lambda fetch: (fetch.fetched_at, fetch.archive_id))
        ):
            old, new = sum_by_registration(earlier), sum_by_registration(later)
            for key in {key for key in old | new if old.get(key) != new.get(key)}:
                change_type = (
                    "added"
                    if key not in old
                    else "withdrawn" if key not in new else "restated"
                )
                expected.append(
                    (
                        later.archive_id,
                        key,
                        url,
                        earlier.archive_id,
                        old.get(key),
                        new.get(key),
                        change_type,
                    )
                )
    assert_rows(discovery.archive_restatements(spark, data_dir), expected)


def test_read_registry_files(spark, data_dir):
    expected = slow.registry_file_rows(slow.load(data_dir, "registry_files"))
    assert_rows(ingestion.read_registry_files(spark, data_dir), expected)


def test_registry_refresh_merge(spark, data_dir, companies, newest_companies):
    stored = companies.first_by_registration()
    incoming = newest_companies.first_by_registration()

    def get_merge_action(key):
        if key in stored and key in incoming:
            return "unchanged" if stored[key] == incoming[key] else "updated"
        return "inserted" if key in incoming else "retired"

    expected = [
        (key, *record, get_merge_action(key))
        for key, record in (stored | incoming).items()
    ]
    assert_rows(maintenance.registry_refresh_merge(spark, data_dir), expected)


def test_repair_double_encoded_names(spark, data_dir):
    def repair(name, n_repairs=0):
        try:
            decoded = name and name.encode("latin-1").decode()
        except UnicodeError:
            return name, n_repairs
        return (name, n_repairs) if decoded == name else repair(decoded, n_repairs + 1)

    expected = [
        (row.registry_row, *repair(row.razao_social))
        for row in slow.load(data_dir, "company_registry")
    ]
    assert_rows(registry.repair_double_encoded_names(spark, data_dir), expected)


def test_read_report_files(spark, data_dir, summaries):
    assert_rows(ingestion.read_report_files(spark, data_dir), summaries)


def test_audit_and_enrich(spark, data_dir, summaries, companies, tmp_path, caplog):
    normalized_rows = [
        (file_id, row_no, slow.tax_key(cnpj), *rest)
        for file_id, row_no, cnpj, *rest in summaries
    ]
    expected = [(*row, *companies.attributes(row[2])) for row in normalized_rows]
    assert_rows(reports.audit_and_enrich(spark, data_dir, str(tmp_path)), expected)

    header, *records = slow.parse_text_records(
        read_report_text(tmp_path / "dados_processados_com_operadoras"), ";"
    )
    assert header[:2] == ["CNPJ", "RazaoSocial"]
    assert [record[0] or None for record in records] == [
        row[2] for row in sorted(normalized_rows, key=lambda row: row[:2])
    ]
    conflicts = read_report_text(tmp_path / "despesas_operadoras_inconsistencias")
    assert conflicts.startswith("CNPJ;REGISTRO_OPERADORA_Registro1;")
    [counts] = registry.registry_conflict_summary(spark, data_dir).collect()
    assert read_report_text(tmp_path / "_audit/registry_conflict_counts").endswith(
        "\n{};{}\n".format(*counts)
    )
    assert (
        "{} tax IDs repeat in the registry, {} of them".format(*counts) in caplog.text
    )


def test_listing_links(spark, data_dir, links):
    expected = [
        (url, position, href)
        for url in links
        for position, href in enumerate(links[url], 1)
    ]
    assert_rows(discovery.listing_links(spark, data_dir), expected)


def test_available_years(spark, data_dir, years):
    expected = {
        (site, year, linked_years.count(year), year == max(linked_years))
        for site, linked_years in years.items()
        for year in linked_years
    }
    assert_rows(discovery.available_years(spark, data_dir), expected)


def test_select_latest_archives(spark, data_dir, latest_archives):
    assert_rows(discovery.select_latest_archives(spark, data_dir), latest_archives)


def test_select_quarters_across_years(spark, data_dir, links, years):
    expected = []
    for site, linked_years in years.items():
        candidates = [
            (f"{site}{year}/", href, year)
            for year in linked_years
            for href in links.get(f"{site}{year}/", [])
        ]
        period_urls = sorted(
            (slow.parse_period(href, year), folder + href)
            for folder, href, year in candidates
            if _is_quarterly_archive(href)
        )
        latest = sorted(
            dict(period_urls).items(), key=lambda item: item[0][::-1], reverse=True
        )[:3]
        expected += [
            (site, rank, url, *period) for rank, (period, url) in enumerate(latest, 1)
        ]
    assert_rows(discovery.select_quarters_across_years(spark, data_dir), expected)


def _is_quarterly_archive(href):
    return href.endswith(".zip") and slow.parse_period(href, 0)[0] in (1, 2, 3, 4)


def test_archive_catalog_gaps(spark, data_dir, links, downloads):
    listed_urls = {
        url + href for url in links for href in links[url] if href.endswith(".zip")
    }
    latest_downloads = slow.latest_per_url(downloads, "archive_id")
    expected = [
        (url, True, 0, None, "not_downloaded")
        for url in listed_urls - latest_downloads.keys()
    ]
    for url, download in latest_downloads.items():
        status = (
            "broken"
            if slow.read_archive(download.zip_bytes) is None
            else "ok" if url in listed_urls else "not_listed"
        )
        expected.append(
            (
                url,
                url in listed_urls,
                sum(other.url == url for other in downloads),
                download.archive_id,
                status,
            )
        )
    assert_rows(discovery.archive_catalog_gaps(spark, data_dir), expected)


def test_quarterly_report_run(
    spark, data_dir, latest_archives, downloads, newest_companies
):
    latest_downloads = slow.latest_per_url(downloads, "archive_id")
    lines = [
        (*match, expense, quarter, year)
        for _, _, _, url, quarter, year in latest_archives
        if url in latest_downloads
        for _, _, key, expense in slow.extract_archive_claims(
            latest_downloads[url].zip_bytes
        )
        for match in newest_companies.matches(key)
    ]
    expected = [
        (*row, *newest_companies.attributes(row[0])) for row in slow.consolidate(lines)
    ]
    assert_rows(reports.quarterly_report_run(spark, data_dir), expected)


@pytest.fixture(scope="module")
def legacy_rows(data_dir):
    registration_aliases = [
        "REGISTRO_OPERADORA",
        "RegistroANS",
        "REG_ANS",
        "REGISTRO_ANS",
        "CD_REGISTRO_ANS",
    ]
    columns = [registration_aliases, *slow.REGISTRY_COLUMNS[1:]]
    rows = []
    for file in slow.load(data_dir, "legacy_registry_files"):
        is_utf8 = file.file_bytes.decode(errors="ignore").encode() == file.file_bytes
        records = slow.parse_text_records(
            file.file_bytes.decode("utf-8-sig" if is_utf8 else "latin-1"), ";"
        )
        if records and all(set(aliases) & set(records[0]) for aliases in columns):
            for row_no, registration, cnpj, *rest in slow.select_columns(
                records, columns
            ):
                keys = slow.registration_key(registration), slow.tax_key(cnpj)
                rows.append(
                    (
                        file.file_id,
                        row_no,
                        file.edition_date,
                        *keys,
                        slow.is_valid(keys[1]),
                        *rest,
                    )
                )
    return sorted(rows, key=lambda row: row[:2])


def test_import_legacy_registry(spark, data_dir, legacy_rows):
    assert_rows(maintenance.import_legacy_registry(spark, data_dir), legacy_rows)


@pytest.fixture(scope="module")
def table_claims(data_dir):
    """Return the ledger table's claims lines as (registration key, expense, quarter, year), grouped by key."""
    statement = f"SELECT reg_ans, ValorDespesas, Trimestre, Ano FROM ({sql.build_statements()['claims_lines']})"
    return slow.group_by(
        create_duckdb_connection(data_dir).execute(statement).fetchall(),
        lambda row: row[0],
    )


def test_tax_id_corrections(
    spark, data_dir, companies, newest_companies, legacy_rows, table_claims
):
    snapshots = sorted(
        slow.load(data_dir, "registry_snapshots"), key=lambda row: row.snapshot_row
    )
    snapshot_keys = [
        (
            slow.registration_key(r.registro_operadora),
            slow.tax_key(r.cnpj),
            r.snapshot_date,
        )
        for r in snapshots
    ]
    sources = {
        "newest": [(*row[1:3], None) for row in newest_companies.rows],
        "current": [(*row[1:3], None) for row in companies.rows],
        "snapshot": sorted(snapshot_keys, key=lambda row: row[2], reverse=True),
        "legacy": sorted(
            ((*row[3:5], row[2]) for row in legacy_rows),
            key=lambda row: row[2],
            reverse=True,
        ),
    }
    registry_rows = slow.load(data_dir, "company_registry")
    row_counts = Counter(
        (row.cnpj, slow.registration_key(row.registro_operadora), row.razao_social)
        for row in registry_rows
    )
    expected = []
    for (cnpj, key, name), count in row_counts.items():
        if (
            key
            and (lines := table_claims[key] * count)
            and not slow.is_valid(slow.tax_key(cnpj))
        ):
            candidates = [
                (row[1], source, row[2])
                for source, rows in sources.items()
                for row in rows
                if row[0] == key
            ]
            valid_candidates = [row for row in candidates if slow.is_valid(row[0])]
            recoverable_total = slow.total(
                line[1]
                for line in lines
                if valid_candidates and name is not None and line[2]
            )
            metrics = (
                len({row[0] for row in valid_candidates}),
                slow.total(line[1] for line in lines),
                recoverable_total,
            )
            expected.append(
                (
                    cnpj,
                    key,
                    name,
                    *(valid_candidates[0] if valid_candidates else [None] * 3),
                    *metrics,
                )
            )
    assert any(row[-1] for row in expected)
    assert_rows(registry.tax_id_corrections(spark, data_dir), expected)


def test_registry_change_impact(
    spark, data_dir, companies, newest_companies, table_claims
):
    def build_report(snapshot):
        lines = [
            (*row[2:4], *line[1:])
            for row in snapshot.rows
            if row[1]
            for line in table_claims[row[1]]
        ]
        return {
            row[:4]: (*row[4:], *snapshot.attributes(row[0]))
            for row in slow.consolidate(lines)
        }

    old = build_report(companies)
    new = build_report(newest_companies)
    expected = [
        (*key, "added", None, None, new[key][0]) for key in new.keys() - old.keys()
    ]
    expected += [
        (*key, "withdrawn", None, old[key][0], None) for key in old.keys() - new.keys()
    ]
    columns = ("ValorDespesas", "MediaTrimestral", "RegistroANS", "Modalidade", "UF")
    for key in old.keys() & new.keys():
        if changed_columns := ", ".join(
            name
            for name, before, after in zip(columns, old[key], new[key])
            if before != after
        ):
            expected.append(
                (*key, "changed", changed_columns, old[key][0], new[key][0])
            )
    assert_rows(registry.registry_change_impact(spark, data_dir), expected)
