"""End-to-end tests from ZIP archives to the exact text of all six reports, using a small set of fictional companies."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from claimtally import cli, filesystem
from claimtally.conventions import CLAIMS_ACCOUNT as CLAIMS
from claimtally.errors import (
    BrokenArchiveError,
    ConfigurationError,
    RowCountError,
    UnfinishedReportError,
)
from claimtally.operators import registry
from claimtally.plans import reports
from claimtally.sinks.conflict_report import conflict_report
from claimtally.sinks.reports import Report, publish, require_finished
from claimtally.sources.reports import (
    read_published_cells,
    read_published_records,
    read_published_sizes,
)
from tests.builders import (
    LEDGER_HEADER,
    make_archive,
    make_delimited_file,
    make_ledger_line,
    with_row_ids,
    table,
    make_tax_id,
    make_workbook,
    write_file,
    write_tables,
)
from tests.compare import assert_rows, read_report_text

REGISTRY = [
    ("100001", "11222333000181", "ALFA SAÚDE", "Medicina de Grupo", "SP"),
    ("100002", "11444777000161", "BETA ODONTO", "Odontologia", "MG"),
    ("100003", "11.444.777/0001-61", "BETA DENTAL", "Odontologia", "RJ"),
    ("100004", "123456000149", "GAMA COOP", "Cooperativa", "RS"),
    ("100005", "11222333000182", "DELTA VIDA", "Filantropia", "BA"),
    ("100006", "12345678000195", "ÉPSILON", "Autogestão", ""),
]
LEDGERS = {
    "1T2025.zip": [
        ("100001", CLAIMS, "0,00", "100,00"),
        ("100001", CLAIMS, "50,00", "250,00"),
        ("100001", "Outras Despesas", "0,00", "999,00"),
        ("100002", CLAIMS, "0,00", "10,00"),
        ("100002", CLAIMS, "0,00", "10,01"),
        ("100003", CLAIMS, "0,00", "40,00"),
        ("0100004", CLAIMS, "0,00", "70,00"),
        ("100005", CLAIMS, "0,00", "5,00"),
        ("999999", CLAIMS, "0,00", "8,00"),
    ],
    "2T2025.zip": [
        ("100001", CLAIMS, "0,00", "500,00"),
        ("100001", CLAIMS, "0,00", "n/d"),
        ("100005", CLAIMS, "0,00", "6,00"),
        ("100006", CLAIMS, "0,00", "1.234,56"),
    ],
    "3T2025.zip": [
        ("100001", CLAIMS, "800,00", "700,00"),
        ("100001", CLAIMS.replace(" / ", "/"), "0,00", "999,00"),
    ],
    "4T2024.zip": [("100001", CLAIMS, "0,00", "999,00")],
}
EXPECTED_REPORTS = {
    "despesas": """CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;MediaTrimestral
00123456000149;GAMA COOP;1;2025;70,00;70,00
11222333000181;ALFA SAÚDE;1;2025;300,00;150,00
11222333000181;ALFA SAÚDE;2;2025;500,00;500,00
11222333000181;ALFA SAÚDE;3;2025;-100,00;-100,00
11444777000161;BETA DENTAL;1;2025;40,00;40,00
11444777000161;BETA ODONTO;1;2025;20,01;10,00
12345678000195;ÉPSILON;2;2025;0,00;
""",
    "dados_processados_com_operadoras": """\
CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas;MediaTrimestral;RegistroANS;Modalidade;UF
00123456000149;GAMA COOP;1;2025;70,00;70,00;100004;Cooperativa;RS
11222333000181;ALFA SAÚDE;1;2025;300,00;150,00;100001;Medicina de Grupo;SP
11222333000181;ALFA SAÚDE;2;2025;500,00;500,00;100001;Medicina de Grupo;SP
11222333000181;ALFA SAÚDE;3;2025;-100,00;-100,00;100001;Medicina de Grupo;SP
11444777000161;BETA DENTAL;1;2025;40,00;40,00;100002;Odontologia;MG
11444777000161;BETA ODONTO;1;2025;20,01;10,00;100002;Odontologia;MG
12345678000195;ÉPSILON;2;2025;0,00;;100006;Autogestão;Registro sem match no cadastro
""",
    "despesas_desvio_padrao": """CNPJ;RazaoSocial;DesvioPadrao
00123456000149;GAMA COOP;
11222333000181;ALFA SAÚDE;305,51
11444777000161;BETA DENTAL;
11444777000161;BETA ODONTO;
12345678000195;ÉPSILON;
""",
    "despesas_cnpjs_invalidos": "CNPJ;REG_ANS;RazaoSocial\n11222333000182;100005;DELTA VIDA\n",
    "despesas_cnpjs_duplicados": """CNPJ;RazaoSocial1;RazaoSocial2;Trimestre;Ano;ValorDespesas1;ValorDespesas2
11444777000161;BETA ODONTO;BETA DENTAL;1;2025;10,00;40,00
""",
    "despesas_operadoras_inconsistencias": """\
CNPJ;REGISTRO_OPERADORA_Registro1;Modalidade_Registro1;UF_Registro1;\
REGISTRO_OPERADORA_Registro2;Modalidade_Registro2;UF_Registro2;Colunas_Inconsistentes;Total_Registros
11444777000161;100002 [INCONSISTENTE];Odontologia;MG [INCONSISTENTE];\
100003 [INCONSISTENTE];Odontologia;RJ [INCONSISTENTE];REGISTRO_OPERADORA, UF;2
""",
}

BASE_URL = "https://site.example/"
NOON = datetime(2026, 1, 1, 12)
REGISTRY_FILE = make_delimited_file(
    [("REGISTRO_OPERADORA", "CNPJ", "Razao_Social", "Modalidade", "UF"), *REGISTRY],
    ";",
    "utf-8",
)
ARCHIVES = {
    "2025/1T2025.zip": make_archive(
        ("a.csv", make_delimited_file([LEDGER_HEADER, *LEDGERS["1T2025.zip"]])),
        ("opinion.pdf", "%PDF"),
        ("b.csv", "REG_ANS\n1\n"),
    ),
    "2025/2T2025.zip": make_archive(
        (
            "deep/a.txt",
            make_delimited_file(
                [["CD_REGISTRO_ANS", *LEDGER_HEADER[1:]], *LEDGERS["2T2025.zip"]], "\t"
            ),
        )
    ),
    "2025/3T2025.zip": make_archive(
        (
            "a.xlsx",
            make_workbook(row[::-1] for row in [LEDGER_HEADER, *LEDGERS["3T2025.zip"]]),
        )
    ),
    "2024/4T2024.zip": make_archive(
        ("a.csv", make_delimited_file([LEDGER_HEADER, *LEDGERS["4T2024.zip"]]))
    ),
}


def write_example_tables(directory, archives=ARCHIVES) -> str:
    pages = {
        "": ["2024/", "2025/"],
        "2024/": ["4T2024.zip"],
        "2025/": ["1T2025.zip", "2T2025.zip", "3T2025.zip", "3T2025.zip", "notes.pdf"],
    }
    return write_tables(
        directory,
        ledger_lines=with_row_ids(
            make_ledger_line(
                reg_ans,
                closing,
                name,
                opening=opening,
                account=account,
                year=int(name[2:6]),
            )
            for name, rows in LEDGERS.items()
            for reg_ans, account, opening, closing in rows
        ),
        company_registry=with_row_ids(
            [value or None for value in row] for row in REGISTRY
        ),
        registry_files=[(1, "registry.csv", REGISTRY_FILE)],
        quarter_archives=with_row_ids(
            (BASE_URL + p, int(p[:4]), p[5:], NOON, content)
            for p, content in archives.items()
        ),
        listing_pages=with_row_ids(
            (
                BASE_URL + path,
                NOON,
                200,
                "".join(f"<a href='{href}'>" for href in hrefs),
            )
            for path, hrefs in pages.items()
        ),
    )


def read_published_reports(output_dir) -> dict[str, str]:
    return {
        entry.name: read_report_text(entry)
        for entry in output_dir.iterdir()
        if not entry.name.startswith("_")
    }


def test_cli_end_to_end(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        cli.main(
            [
                "quarterly_report_run",
                "--input",
                write_example_tables(tmp_path),
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    assert read_published_reports(output_dir) == EXPECTED_REPORTS
    assert "1T2025.zip;b.csv;missing_columns;DESCRICAO" in read_report_text(
        output_dir / "_audit" / "failed_ledgers"
    )


def test_cli_end_to_end_from_raw_downloads(spark, tmp_path):
    for path, content in {**ARCHIVES, "registry.csv": REGISTRY_FILE}.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(content)
    input_args = [
        "--input",
        f"{tmp_path}/in",
        "--registry",
        f"{tmp_path}/in/registry.csv",
    ]
    assert (
        cli.main(["report_on_downloads", *input_args, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert read_published_reports(tmp_path / "out") == EXPECTED_REPORTS


def test_input_without_archives_fails_without_publishing(spark, tmp_path, capsys):
    input_args = ["--input", str(tmp_path), "--registry", str(tmp_path)]
    assert (
        cli.main(["report_on_downloads", *input_args, "--output", f"{tmp_path}/out"])
        == 1
    )
    assert "there is no ZIP file" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_rerun_overwrites_all_reports_even_with_empty_results(
    spark, tmp_path, many_partitions
):
    output_dir = tmp_path / "out"
    reports.quarterly_report_from_lines(
        spark, write_example_tables(tmp_path), str(output_dir)
    )
    assert read_published_reports(output_dir) == EXPECTED_REPORTS

    assert reports.quarterly_report_from_lines(
        spark, write_tables(tmp_path / "nothing"), str(output_dir)
    ).isEmpty()
    headers = {
        name: text.partition("\n")[0] + "\n" for name, text in EXPECTED_REPORTS.items()
    }
    headers["despesas_operadoras_inconsistencias"] = (
        "CNPJ;Colunas_Inconsistentes;Total_Registros\n"
    )
    assert read_published_reports(output_dir) == headers
    sizes_df = read_published_sizes(
        spark, *(str(output_dir / name) for name in EXPECTED_REPORTS)
    )
    assert_rows(
        sizes_df, [(name, header.strip(), 0) for name, header in headers.items()]
    )


def test_account_and_archive_count_are_configurable(spark, tmp_path):
    account = CLAIMS.replace(" / ", "/")
    result_df = reports.quarterly_report_run(
        spark, write_example_tables(tmp_path), account=account, n_archives=1
    )
    assert_rows(
        result_df.select("Trimestre", "ValorDespesas"), [(3, Decimal("999.00"))]
    )


def test_corrupt_archive_fails_before_writing_output(spark, tmp_path):
    input_dir = write_example_tables(
        tmp_path, ARCHIVES | {"2025/2T2025.zip": b"<html>error</html>"}
    )
    with pytest.raises(BrokenArchiveError, match="2025/2T2025.zip"):
        reports.quarterly_report_run(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_enrichment_join_fan_out_raises_row_count_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        registry,
        "first_rows",
        lambda df: df.withColumnRenamed("reg_ans", "RegistroANS"),
    )
    with pytest.raises(RowCountError, match="7 rows became 9"):
        reports.quarterly_report_from_lines(
            spark, write_example_tables(tmp_path), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_cli_exits_with_error_message_on_missing_column(spark, tmp_path, capsys):
    table(spark, "ledger_lines", []).drop("descricao").write.parquet(
        str(tmp_path / "ledger_lines.parquet")
    )
    assert (
        cli.main(
            [
                "quarterly_report_from_lines",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "ledger_lines lacks the columns descricao" in capsys.readouterr().err


def test_cli_writes_result_as_parquet_for_job_without_sink(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "--show",
                "0",
                "invalid_id_report",
                "--input",
                write_example_tables(tmp_path),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(output_dir), [("11222333000182", "100005", "DELTA VIDA")]
    )


def test_fields_use_minimal_quoting_and_round_trip(spark, tmp_path, many_partitions):
    serialized_by_value = {
        None: "",
        "": "",
        " spaced ": " spaced ",
        '"': '""""',
        "#1, a\\b": "#1, a\\b",
        "007": "007",
        "a\n\nb": '"a\n\nb"',
        "a\r\nb": '"a\r\nb"',
        "a\rb": '"a\rb"',
        "a;b": '"a;b"',
        "Ａ \x85": "Ａ \x85",
        "\U0001f3e5": "\U0001f3e5",
    }
    rows = [
        (name, Decimal("-1e20"), 1e7 + 0.5) for name in reversed(serialized_by_value)
    ]
    df = spark.createDataFrame(
        rows, "name string, total decimal(28,2), deviation double"
    )
    [report_dir] = publish(spark, str(tmp_path), {"my report": Report(df, ["name"])})

    amounts = ["-100000000000000000000,00", "10000000,50"]
    expected_body = "".join(
        ";".join([field, *amounts]) + "\n" for field in serialized_by_value.values()
    )
    assert (
        read_report_text(tmp_path / "my report")
        == "name;total;deviation\n" + expected_body
    )
    assert_rows(
        read_published_sizes(spark, report_dir),
        [("my report", "name;total;deviation", len(serialized_by_value))],
    )
    assert_rows(
        read_published_records(spark, report_dir),
        with_row_ids(
            [";".join([field, *amounts])] for field in serialized_by_value.values()
        ),
    )
    totals_df = (
        read_published_cells(spark, report_dir, "name")
        .filter("column_no = 2")
        .select("name", "cell")
    )
    assert_rows(totals_df, [(name or "", amounts[0]) for name in serialized_by_value])


def test_conflict_report_includes_all_records_of_large_group(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr("claimtally.sinks.conflict_report._FIELDS_PER_FILE", 60_000)
    monkeypatch.setattr("claimtally.sinks.conflict_report._PLACES_PER_FRAGMENT", 4499)
    rows = [(str(n), make_tax_id(1), "A", "m", "SP") for n in range(1, 9001)]
    rows += [(str(n), make_tax_id(2 + n // 2), "B", "m", None) for n in range(2, 42)]
    report = conflict_report(
        registry.companies(table(spark, "company_registry", with_row_ids(rows)[::-1]))
    )
    [report_dir] = publish(spark, str(tmp_path), {"wide": report})

    header, *records = (
        record.split(";") for record in read_report_text(tmp_path / "wide").splitlines()
    )
    assert len(list((tmp_path / "wide").glob("*.csv"))) > 8
    assert [record[0] for record in records] == sorted({row[1] for row in rows})
    assert {len(record) for record in records} == {len(header)} == {27_003}
    assert records[0][1:-2:3] == [f"{n} [INCONSISTENTE]" for n in range(1, 9001)]
    expected_cells = [
        (r[0], header[index], index + 1, cell)
        for r in records
        for index, cell in enumerate(r)
        if index and cell
    ]
    assert_rows(read_published_cells(spark, report_dir, "CNPJ"), expected_cells)


def test_failed_report_write_preserves_previous_reports(spark, tmp_path):
    publish(
        spark, str(tmp_path), {"a": Report(spark.range(1)), "b": Report(spark.range(1))}
    )
    failing_df = spark.range(1).selectExpr("string(raise_error('on purpose')) AS id")
    with pytest.raises(PySparkException, match="on purpose"):
        publish(
            spark,
            str(tmp_path),
            {"a": Report(spark.range(5, 6)), "b": Report(failing_df)},
        )
    assert {entry.name: read_report_text(entry) for entry in tmp_path.iterdir()} == {
        "a": "id\n0\n",
        "b": "id\n0\n",
    }


@pytest.mark.parametrize("name", ["notes", "..", ""])
def test_publish_refuses_to_overwrite_non_report_directories(spark, tmp_path, name):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    with pytest.raises(ConfigurationError):
        publish(
            spark,
            str(tmp_path),
            {"fine": Report(spark.range(1)), name: Report(spark.range(1))},
        )
    assert [path.name for path in sorted(tmp_path.rglob("*"))] == ["notes", "mine.txt"]


def test_interrupted_publish_is_detected_on_read(spark, tmp_path, monkeypatch):
    def make_reports(version):
        return {name: Report(spark.range(version, version + 1)) for name in "ab"}

    def replace_once_then_fail(*args):
        monkeypatch.setattr(filesystem, "replace_file", lambda *_: 1 / 0)
        original_replace_file(*args)

    report_dirs = publish(spark, str(tmp_path), make_reports(1))
    original_replace_file = filesystem.replace_file
    require_finished(spark, *report_dirs)
    monkeypatch.setattr(filesystem, "replace_file", replace_once_then_fail)
    with pytest.raises(ZeroDivisionError):
        publish(spark, str(tmp_path), make_reports(2))
    for report_dir in report_dirs:
        with pytest.raises(UnfinishedReportError):
            read_published_records(spark, report_dir)
    monkeypatch.undo()
    require_finished(spark, *publish(spark, str(tmp_path), make_reports(2)))


def test_reads_reports_across_file_splits(spark, tmp_path):
    rows = [(f"{n:03d}", ';;\n\n"' * (n % 3) or None, None, "x") for n in range(60)]
    report = Report(
        spark.createDataFrame(rows, "a string, b string, c string, d string"), ["a"]
    )
    [report_dir] = publish(spark, str(tmp_path), {"split": report})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        cells = read_published_cells(spark, report_dir, "a").collect()
        records = read_published_records(spark, report_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(
        cells,
        [
            (row[0], "abcd"[index], index + 1, row[index])
            for row in rows
            for index in (1, 3)
            if row[index]
        ],
    )
    assert (
        "".join(f"{text}\n" for _, text in sorted(records))
        == read_report_text(tmp_path / "split").partition("\n")[2]
    )


def test_consolidate_expenses_writes_four_reports(spark, tmp_path):
    reports.consolidate_expenses(
        spark, write_example_tables(tmp_path), str(tmp_path / "out")
    )
    expected = {
        name: EXPECTED_REPORTS[name]
        for name in EXPECTED_REPORTS
        if "operadoras" not in name
    }
    with_prior_year_row = "-100,00\n11222333000181;ALFA SAÚDE;4;2024;999,00;999,00\n"
    expected["despesas"] = expected["despesas"].replace(
        "-100,00\n", with_prior_year_row
    )
    # Sample standard deviation of 300, 500, -100 and 999.
    expected["despesas_desvio_padrao"] = expected["despesas_desvio_padrao"].replace(
        "305,51", "456,93"
    )
    assert read_published_reports(tmp_path / "out") == expected


def test_accepts_missing_optional_ledger_columns_and_legacy_registry_header(
    spark, tmp_path
):
    full_schema_dir = write_example_tables(tmp_path / "wide")
    minimal_schema_dir = tmp_path / "narrow"
    ledger_df = spark.read.parquet(f"{full_schema_dir}/ledger_lines.parquet").drop(
        "filed_at", "cd_conta", "member_name"
    )
    ledger_df.write.parquet(f"{minimal_schema_dir}/ledger_lines.parquet")
    registry_df = spark.read.parquet(f"{full_schema_dir}/company_registry.parquet")
    registry_df.withColumnRenamed("registro_operadora", "RegistroANS").write.parquet(
        f"{minimal_schema_dir}/company_registry.parquet"
    )
    assert (
        cli.main(
            [
                "quarterly_report_from_lines",
                "--input",
                str(minimal_schema_dir),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert read_published_reports(tmp_path / "out") == EXPECTED_REPORTS


def test_latin1_registry_fails_with_one_line_error_unless_encoding_is_set(
    spark, tmp_path, capsys
):
    command = [
        "quarterly_report_run",
        "--input",
        write_example_tables(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    files = [(1, "old.csv", REGISTRY_FILE.decode().encode("latin-1"))]
    write_file(tmp_path / "registry_files.parquet", "registry_files", files)
    assert cli.main(command) == 1
    [message] = capsys.readouterr().err.splitlines()
    assert message.startswith(
        "claimtally: file old.csv (file_id 1) is unreadable: UnicodeDecodeError"
    )
    assert cli.main([*command, "--registry-encoding", "latin-1"]) == 0
    assert read_published_reports(tmp_path / "out") == EXPECTED_REPORTS


def test_ledger_encoding_is_configurable(spark, tmp_path, capsys):
    content = make_delimited_file(
        [LEDGER_HEADER, ["1", "Saúde", "0", "1"]], encoding="utf-8"
    )
    command = [
        "read_delimited_ledgers",
        "--input",
        write_tables(tmp_path, ledger_files=[(1, 2025, "a.csv", content)]),
    ]
    assert cli.main([*command, "--ledger-encoding", "utf-8"]) == 0
    assert "Saúde" in capsys.readouterr().out
    assert cli.main([*command, "--ledger-encoding", "none such"]) == 1
