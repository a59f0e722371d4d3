"""Test the source readers against format edge cases and corrupt files. All inputs are synthetic."""

import csv
import io
import random
import subprocess
import sys
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from claimtally.errors import MissingColumnsError
from claimtally.sources import decoding, folders
from claimtally.sources.decoding import Decoder
from claimtally.sources.delimited import parse
from claimtally.sources.ledgers import open_archives, open_files
from claimtally.sources.registry import registry_records, build_registry_table
from claimtally.sources.reports import summary_rows
from claimtally.sources.tables import conform_to_schema
from tests import brute_force as slow
from tests.builders import (
    LEDGER_HEADER,
    make_archive,
    make_delimited_file,
    with_row_ids,
    table,
    text_row,
    make_workbook,
    make_workbook_from_xml,
)
from tests.compare import assert_rows

HEADER = make_delimited_file([LEDGER_HEADER])


@pytest.fixture(params=[1 << 20, 9], ids=["whole", "in pieces"])
def piece_bytes(request):
    return request.param


def open_ledger_files(spark, files: dict[str, bytes], **options):
    rows = with_row_ids((2025, name, content) for name, content in files.items())
    return open_files(table(spark, "ledger_files", rows), ["file_name"], **options)


def test_parses_quoting_line_endings_and_nulls(spark, piece_bytes):
    body = b'\r\n1;"a;\r\n""b""";NA; 2 \r\n\n2;;""\n3;x\ry;5" wide;"a"b\n""\n \n4;\xe9\x85\x00;;last'
    expected = [
        ("1", 'a;\r\n"b"', "NA", " 2 "),
        ("2", None, None, None),
        ("3", "x\ry", '5" wide', "ab"),
        (None, None, None, None),
        (" ", None, None, None),
        ("4", "é\x85\x00", None, "last"),
    ]
    ledgers = open_ledger_files(
        spark, {"a.csv": b"\n" + HEADER + body}, piece_bytes=piece_bytes
    )
    assert_rows(ledgers.rows().drop("file_name"), with_row_ids(expected))


def test_rows_are_independent_of_file_format_column_alias_and_column_order(spark):
    aliases = [
        "REGISTRO_OPERADORA",
        "REG_ANS",
        "CD_REGISTRO_ANS",
        "REGISTRO_ANS",
        "CD_REG_ANS",
    ]
    files = {}
    for rank, alias in enumerate(aliases):
        lower_priority_aliases = aliases[rank + 1 :]
        records = [
            [
                *lower_priority_aliases,
                "VL_SALDO_FINAL",
                "DESCRICAO",
                alias,
                "VL_SALDO_INICIAL",
                "DESCRICAO",
            ],
            [
                *("weak" for _ in lower_priority_aliases),
                "2",
                "Saúde",
                "007",
                "1",
                "second",
            ],
            [*("weak" for _ in lower_priority_aliases), "4", "b", "", "3", "second"],
        ]
        files |= {
            f"{alias}.csv": make_delimited_file(records),
            f"{alias}.txt": make_delimited_file(records, "\t"),
        }
        files |= {f"{alias}.xlsx": make_workbook(records)}
    expected = [(1, "007", "Saúde", "1", "2"), (2, None, "b", "3", "4")]
    assert_rows(
        open_ledger_files(spark, files).rows(),
        [(name, *row) for name in files for row in expected],
    )


def test_invalid_file_does_not_affect_other_files(spark):
    valid_csv = HEADER + b"1;a;2;3\n"
    cases = {
        "good.csv": (valid_csv, "ok", None, 1),
        "no_records.csv": (HEADER, "ok", None, 0),
        "upper.CSV": (valid_csv, "unsupported", None, 0),
        "empty.csv": (b"\n\n", "unreadable", None, 0),
        "open_quote.csv": (valid_csv + b'"2;a\n', "unreadable", None, 0),
        "quote_at_end.csv": (valid_csv + b'"', "unreadable", None, 0),
        "stray_field.csv": (valid_csv + b"1;a;2;3;\n", "unreadable", None, 0),
        "marked.csv": (b"\xef\xbb\xbf" + valid_csv, "missing_columns", "REG_ANS", 0),
        "narrow.csv": (
            b"DESCRICAO ;REG_ANS;VL_SALDO_INICIAL\n",
            "missing_columns",
            "DESCRICAO, VL_SALDO_FINAL",
            0,
        ),
        "text.xlsx": (valid_csv, "unreadable", None, 0),
        "no_book.xlsx": (make_archive(("a.txt", "x")), "unreadable", None, 0),
        "no_rows.xlsx": (make_workbook([]), "unreadable", None, 0),
        "late_header.xlsx": (
            make_workbook_from_xml('<row r="2"><c><v>1</v></c></row>'),
            "unreadable",
            None,
            0,
        ),
        "bad_xml.xlsx": (
            make_workbook_from_xml(text_row(LEDGER_HEADER) * 2 + "<row>"),
            "unreadable",
            None,
            0,
        ),
    }
    ledgers = open_ledger_files(
        spark, {name: case[0] for name, case in cases.items()}
    ).materialized()
    outcomes_df = ledgers.outcomes().select("file_name", "status", "missing", "n_rows")
    assert_rows(outcomes_df, [(name, *case[1:]) for name, case in cases.items()])
    assert_rows(ledgers.rows(), [("good.csv", 1, "1", "a", "2", "3")])
    assert ledgers.failures().count() == len(cases) - 2


@pytest.mark.parametrize("piece_bytes", [1 << 20, 300])
def test_large_files_are_read_in_blocks_and_fully_dropped_if_malformed(
    spark, piece_bytes
):
    records = [
        [str(row_number), "kept" if row_number % 3 else "other", "0", "1"]
        for row_number in range(1, 101)
    ]
    content = make_delimited_file([LEDGER_HEADER, *records])
    files = {
        "a.csv": content,
        "b.xlsx": make_workbook([LEDGER_HEADER, *records]),
        "cut.csv": content + b'"',
    }
    ledgers = open_ledger_files(
        spark, files, block_records=7, mentioning="kept", piece_bytes=piece_bytes
    ).materialized()
    expected = [
        (name, int(row[0]), *row)
        for name in ("a.csv", "b.xlsx")
        for row in records
        if row[1] == "kept"
    ]
    assert_rows(ledgers.rows(), expected)
    assert_rows(
        ledgers.outcomes().select("file_name", "n_rows"),
        [("a.csv", 100), ("b.xlsx", 100), ("cut.csv", 0)],
    )
    assert ledgers.blocks.selectExpr("max(size(records))").first()[0] == 7


@pytest.mark.parametrize("encoding", ["iso-8859-1", "utf-8-sig"])
def test_splitting_input_does_not_change_decoded_records(encoding, monkeypatch):
    rng = random.Random(8)
    tokens = ["a", "é", ";", "\n", "\n", "\r\n", "\r", '"', '""', '"x\n;y"']
    prefixes = ["a;b;c;d\n", '"a\n";b;c\n', "\n\r\n", ""]
    texts = sorted(
        {
            rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(25)))
            for _ in range(1500)
        }
    )
    file_batch = pa.record_batch(
        [texts, ["a.csv"] * len(texts), [text.encode(encoding) for text in texts]],
        list("tnc"),
    )

    def group_records_by_text(batches):
        blocks_by_text = slow.group_by(
            (block for batch in batches for block in batch.to_pylist()),
            lambda block: block["t"],
        )
        readable = {
            text: blocks
            for text, blocks in blocks_by_text.items()
            if not any(block["problem"] for block in blocks)
        }
        return {
            t: [(b["header"], r["fields"]) for b in blocks for r in b["records"]]
            for t, blocks in readable.items()
        }

    decoder = Decoder(encoding)
    expected = group_records_by_text(decoder.decode([file_batch]))
    assert 300 < len(expected) < len(texts) - 300
    first_pass = pa.Table.from_batches(
        Decoder(encoding, piece_bytes=4).decode([file_batch])
    ).combine_chunks()
    splits = first_pass.filter(first_pass["piece"].is_valid()).select(
        ["t", "member_name", "piece"]
    )
    unsplit_blocks = first_pass.filter(first_pass["piece"].is_null())
    assert (
        group_records_by_text(
            [*unsplit_blocks.to_batches(), *decoder.decode(splits.to_batches())]
        )
        == expected
    )

    monkeypatch.setattr(decoding, "_CHUNK_BYTES", 5)
    monkeypatch.setattr(decoding, "_PARTS_HELD_PLAIN", 1)
    assert group_records_by_text(decoder.decode([file_batch])) == expected


def test_batch_parsing_matches_stdlib_csv_reader():
    rng = random.Random(9)
    tokens = ["a", "é", ";", "\n", "\r\n", '"', '"', '""', '-"']
    texts = [
        rng.choice(["", "a;b;c\n"]) + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    expected = []
    for text in texts:
        *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""), delimiter=";")
        )
        expected.append(
            records
            if last_record == ["end"]
            and all(len(record) <= len(records[0]) for record in records)
            else []
        )
    records, record_counts, errors = parse([text.encode() for text in texts], ";")
    assert records.to_pylist() == [
        record for file_records in expected for record in file_records
    ]
    assert record_counts.tolist() == list(map(len, expected))
    assert [not error for error in errors] == list(map(bool, expected))


@pytest.mark.parametrize("error", [ValueError, KeyError, RuntimeError, OSError])
@pytest.mark.parametrize(
    "step", ["delimited._lines", "formats._column_number", "decoding._place"]
)
def test_internal_decoder_errors_propagate_instead_of_marking_file_unreadable(
    monkeypatch, step, error
):
    def raise_error(*_):
        raise error("on purpose")

    monkeypatch.setattr(f"claimtally.sources.{step}", raise_error)
    content = make_archive(
        ("a.csv", HEADER * 2), ("b.xlsx", make_workbook([LEDGER_HEADER] * 2))
    )
    with pytest.raises(error, match="on purpose"):
        list(
            Decoder(zipped=True, columns=[["REG_ANS"]]).decode(
                [pa.record_batch([[1], [""], [content]], list("inc"))]
            )
        )


def test_corrupt_archives_and_workbooks_do_not_fail_the_task():
    rng = random.Random(3)
    workbook = make_workbook([LEDGER_HEADER, ["1", "a", "2", "3"]])
    for zipped, content in [
        (False, workbook),
        (True, make_archive(("a.csv", HEADER * 9), ("é.xlsx", workbook))),
    ]:
        copies = [bytearray(content) for _ in range(1500)]
        for copy in copies:
            copy[rng.randrange(len(copy))] = rng.randrange(256)
        file_batch = pa.record_batch(
            [range(1500), ["a.xlsx"] * 1500, list(map(bytes, copies))], list("inc")
        )
        blocks = pa.Table.from_batches(Decoder(zipped=zipped).decode([file_batch]))
        assert 100 < blocks["problem"].null_count < len(blocks) - 100


def test_large_archive_member_is_decoded_by_multiple_tasks(spark):
    content = make_archive(
        (
            "a.csv",
            make_delimited_file(
                [
                    LEDGER_HEADER,
                    *([str(n), "x", "0", str(n**3)] for n in range(1, 3001)),
                ]
            ),
        )
    )
    archives_df = table(
        spark,
        "quarter_archives",
        [(1, "url", 2025, "1T2025.zip", datetime(2025, 1, 1), content)],
    )
    ledger_df = open_archives(archives_df, piece_bytes=1000).rows()
    assert_rows(
        ledger_df.select("row_no", "reg_ans"), [(n, str(n)) for n in range(1, 3001)]
    )
    assert len(ledger_df.inputFiles()) > 1


def test_executors_can_decode_without_package_installed(tmp_path):
    script = """
import pickle, sys, pyarrow
sys.modules["claimtally"] = None
decode, content = pickle.load(sys.stdin.buffer)
print(sorted(next(decode([pyarrow.record_batch([[1], [""], [content]], list("inc"))]))["n_records"].to_pylist()))"""
    content = make_archive(
        ("a.csv", HEADER * 2), ("b.xlsx", make_workbook([LEDGER_HEADER] * 3))
    )
    payload = cloudpickle.dumps((Decoder(zipped=True).decode, content))
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        capture_output=True,
        cwd=tmp_path,
        check=True,
    )
    assert result.stdout.strip() == b"[1, 2]"


def test_parses_workbook_cells(spark):
    shared_strings_xml = '<si><r><t xml:space="preserve"> A &amp; </t></r><r><t>B_x000D_</t></r><rPh><t>no</t></rPh></si>'
    shared_strings_xml += "<si><t/></si>"
    rows_xml = """
        <row r="3"><c r="A3"><v>701</v></c><c r="B3" t="s"><v>0</v></c><c r="D3"><f>1+1</f><v>1234.5</v></c></row>
        <row r="4"><c r="A4"/><c r="B4" t="s"><v>1</v></c></row>
        <row r="5"><c r="AB5" t="str"><v>far right</v></c></row>"""
    ledgers = open_ledger_files(
        spark,
        {
            "a.xlsx": make_workbook_from_xml(
                text_row(LEDGER_HEADER) + rows_xml, shared_strings_xml
            )
        },
    )
    assert_rows(
        ledgers.rows().drop("file_name"),
        [(1, "701", " A & B\r", None, "1234.5"), (2, None, None, None, None)],
    )


def test_handles_nested_duplicate_and_corrupt_archive_members(spark, piece_bytes):
    first_csv = HEADER + b"1;a;2;3\n"
    second_csv = HEADER + b"9;z;8;7\n"
    mixed_archive = make_archive(
        ("dados/", ""),
        ("dados/região/a.csv", first_csv),
        ("twice.csv", first_csv),
        ("twice.csv", second_csv),
        ("inner.zip", make_archive(("hidden.csv", first_csv))),
    )
    corrupt_archive = bytearray(
        make_archive(("hit.csv", first_csv), ("spared.csv", second_csv))
    )
    corrupt_archive[45] ^= 0xFF
    contents = [
        mixed_archive,
        bytes(corrupt_archive),
        mixed_archive[:-30],
        b"<html>",
        make_archive(),
    ]
    archive_rows = with_row_ids(
        ("url", 2025, "1T2025.zip", datetime(2025, 1, 1), content)
        for content in contents
    )
    ledgers = open_archives(
        table(spark, "quarter_archives", archive_rows), piece_bytes=piece_bytes
    ).materialized()
    assert_rows(
        ledgers.outcomes().select("archive_id", "member_name", "status"),
        [
            (1, "dados/região/a.csv", "ok"),
            (1, "twice.csv", "ok"),
            (1, "inner.zip", "unsupported"),
            (2, "hit.csv", "unreadable"),
            (2, "spared.csv", "ok"),
            (3, None, "bad_archive"),
            (4, None, "bad_archive"),
        ],
    )
    result_df = ledgers.rows().select("member_name", "reg_ans")
    assert_rows(
        result_df,
        [("dados/região/a.csv", "1"), ("twice.csv", "9"), ("spared.csv", "9")],
    )


def test_registry_table_preserves_row_order_accents_and_leading_zeros(spark):
    later_csv = (
        "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF\n3;03;C;m;SP\n".encode()
    )
    earlier_csv = '"UF";REGISTRO_OPERADORA;REG_ANS;CD_CNPJ;NM_RAZAO_SOCIAL;Modalidade\nMG;9;01;001;É ;m\nRJ;9;;02;B\n'
    files_df = table(
        spark,
        "registry_files",
        [(7, "b", later_csv), (2, "a", earlier_csv.encode("utf-8-sig"))],
    )
    expected = [
        ("01", "001", "É ", "m", "MG"),
        (None, "02", "B", None, "RJ"),
        ("3", "03", "C", "m", "SP"),
    ]
    assert_rows(build_registry_table(files_df), with_row_ids(expected))


@pytest.mark.parametrize(
    ("reader", "content", "complaint"),
    [
        (
            registry_records,
            b"REG_ANS;CNPJ;Razao_Social\n",
            "lacks the columns Modalidade, UF",
        ),
        (
            registry_records,
            b"REG_ANS;CNPJ;Razao_Social;Modalidade;UF\n1;2;\xc9;m;SP\n",
            "is unreadable: Unicode",
        ),
        (registry_records, b"", "is unreadable"),
        (summary_rows, b"Ano\n2020\n", "lacks the columns CNPJ"),
    ],
)
def test_invalid_registry_or_summary_file_fails_the_job(
    spark, reader, content, complaint
):
    with pytest.raises(
        PySparkException, match=rf"file bad\.csv \(file_id 4\) {complaint}"
    ):
        reader(table(spark, "registry_files", [(4, "bad.csv", content)])).count()


def test_invalid_summary_field_becomes_null_without_affecting_other_fields(spark):
    content = "ValorDespesas;Ano;CNPJ;Trimestre\n12,50;2020;007;01\n#ERRO; 2020;;1234567890\n1e20;-1;x;1.0\n"
    summary_df = summary_rows(
        table(spark, "report_files", [(1, "a.csv", content.encode("utf-8-sig"))])
    )
    expected = [
        ("007", None, 1, 2020, Decimal("12.50"), None),
        (None, None, None, None, None, None),
        ("x", None, None, None, Decimal("1e20"), None),
    ]
    assert_rows(summary_df.drop("file_id"), with_row_ids(expected))


def test_conform_to_schema_accepts_source_headers_and_rejects_missing_columns(spark):
    header = [
        "UF",
        "REGISTRO_OPERADORA",
        "REG_ANS",
        "CD_CNPJ",
        "Razao_Social",
        "Modalidade",
        "registry_row",
    ]
    df = spark.createDataFrame([("SP", "weak", 701, "001", "A", "m", 1)], header)
    assert_rows(
        conform_to_schema(df, "company_registry"), [(1, "701", "001", "A", "m", "SP")]
    )
    with pytest.raises(
        MissingColumnsError, match="company_registry lacks the columns cnpj, uf"
    ):
        conform_to_schema(df.drop("CD_CNPJ", "UF"), "company_registry")


def test_read_binary_files_loads_directory_as_table(spark, tmp_path):
    for path in ("2024/região a+b 100%.csv", "loose/3T2023.txt", "loose/notes.pdf"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(HEADER)
    expected = [
        (2024, "região a+b 100%.csv", HEADER),
        (2023, "3T2023.txt", HEADER),
        (0, "notes.pdf", HEADER),
    ]
    assert_rows(folders.read_binary_files(spark, str(tmp_path)), with_row_ids(expected))
