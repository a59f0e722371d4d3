import random
import re
import sys
import unicodedata
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct

from claimtally.functions import identifiers, links, money, periods, text
from tests import brute_force as slow
from tests.builders import make_tax_id


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_amount(spark, either_ansi_mode):
    valid_amounts = {
        "12,5": "12.50",
        "-3,00": "-3.00",
        "  +7 ": "7.00",
        "1.234": "1.23",
        "1e3": "1000.00",
        ",5": "0.50",
        "5,": "5.00",
        "2,675": "2.68",
        "2,665": "2.66",
        "-2,665000": "-2.66",
        "1,25E-1": "0.12",
        "0,125" + "0" * 60 + "1": "0.13",
        "0,134" + "9" * 60: "0.13",
        "0" * 60 + "1,00": "1.00",
        "9999999999999999,994": "9999999999999999.99",
        "0e999": "0.00",
        "1e-999999999": "0.00",
    }
    malformed = [
        "1.234,56",
        "(3,00)",
        "n/d",
        "NaN",
        "Infinity",
        "1d",
        "",
        " ",
        ",",
        "-",
        "1e",
        None,
    ]
    malformed += ["1,00\n", "\t1", "\N{ARABIC-INDIC DIGIT ONE}"]
    too_large = [
        "9999999999999999,995",
        "1e16",
        "1e999999999",
        "1e2147483647",
        "1e99999999999",
    ]
    expected = {
        raw: Decimal(value) for raw, value in valid_amounts.items()
    } | dict.fromkeys(malformed + too_large)
    assert_maps(spark, money.parse_amount("value"), expected)


def test_random_amounts_match_exact_arithmetic(spark):
    rng = random.Random(1)

    def random_digits(max_length):
        return "".join(rng.choices("0005591234", k=rng.randint(0, max_length)))

    exponents = ["", "", "", "e2", "E-3", "e+11"]
    raw_amounts = [
        f"{rng.choice('+- ')}{random_digits(28)}{rng.choice(',.')}{random_digits(5)}{rng.choice(exponents)}"
        for _ in range(3000)
    ]
    assert_maps(
        spark,
        money.parse_amount("value"),
        {value: slow.amount(value) for value in raw_amounts},
    )
    assert_maps(
        spark,
        money.parse_amount("value", money.TOTAL_TYPE),
        {value: slow.amount(value, 26) for value in raw_amounts},
    )


def test_balance_change_returns_null_on_overflow(spark):
    doubled = money.balance_change(-col("value"), col("value"))
    assert_maps(
        spark,
        doubled,
        {Decimal("9e15"): None, Decimal("-1.50"): Decimal("-3.00")},
        money.AMOUNT_TYPE,
    )


def test_division_rounds_once_and_half_even(spark, either_ansi_mode):
    rng = random.Random(2)
    cases = [(rng.randint(-300, 300), rng.randint(1, 8)) for _ in range(500)]
    line_count = 2 * 10**12
    cases += [
        (sign * (2001 * line_count // 2 + offset), line_count)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    cases += [
        (10**15 + offset, count)
        for offset in range(-12, 12)
        for count in (2, 4, 6, 4 * 10**14 - 2)
    ]
    cases += [(10**28 - 1, 2), (10**28 - 3, 2)]
    rows = [(Decimal(f"{cents}e-2"), count) for cents, count in cases] + [
        (Decimal("0.00"), 0)
    ]
    totals_df = spark.createDataFrame(rows, "total decimal(28,2), n bigint")
    actual = [
        row[0]
        for row in totals_df.select(
            money.divide_to_cents("total", "n", money.TOTAL_TYPE)
        ).collect()
    ]
    assert actual == [
        slow.to_cents(Fraction(cents, 100 * count)) for cents, count in cases
    ] + [None]


def test_normalize_registration_number(spark):
    expected = {
        "000701": "701",
        " 0701 ": "701",
        "7010": "7010",
        "0 7": " 7",
        "\t7": "\t7",
        "N/D": "N/D",
    }
    assert_maps(
        spark,
        identifiers.normalize_registration_number("value"),
        expected | dict.fromkeys(["000", " ", "", None]),
    )


@pytest.mark.parametrize(("pad", "short"), [(True, "valid"), (False, "too_short")])
def test_tax_id_validation_status(spark, pad, short):
    # All tax IDs are synthetic.
    expected = {
        "11222333000181": "valid",
        "11.222.333/0001-81": "valid",
        "11222333000505": "valid",
        "11222333001404": "valid",
        "123456000149": short,
        "11222333000191": "first_check",
        "11222333000182": "second_check",
        "00000000000000": "same_digits",
        "112223330001810": "too_long",
        "abc": "missing",
        "": "missing",
        None: "missing",
    } | {make_tax_id(root * 7919): "valid" for root in range(200)}
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    normalized_df = df.withColumn("key", identifiers.normalize_tax_id("value", pad))
    assert (
        dict(
            normalized_df.select("value", identifiers.validate_tax_key("key")).collect()
        )
        == expected
    )


def test_period_from_name(spark):
    expected = {
        "3T2025.zip": (3, 2025),
        "12T2025.zip": (2, 2025),
        "0T2025.zip": (None, 2025),
        "9T0001.zip": (9, 1),
        "1T202_4T20231_2T2024.zip": (4, 2023),
        "3t2025.zip": (None, 1999),
        "": (None, 1999),
    }
    assert_maps(
        spark, struct(*periods.period_from_name("value", lit(1999)).values()), expected
    )


def test_year_from_href(spark):
    non_year_hrefs = dict.fromkeys(
        ["2025", "1999/", "/x/2025/", "2027_previa/", "2025/\n"]
    )
    assert_maps(
        spark, periods.year_from_href(col("value")), {"2025/": 2025} | non_year_hrefs
    )


def test_fold_matches_unicode_decomposition_for_every_character(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "".join(characters[start : start + 50_000])
        for start in range(0, len(characters), 50_000)
    ] + ["a-b 1"]
    expected = [
        re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", value)).upper()
        for value in texts
    ]
    assert evaluate(spark, text.fold(col("value")), texts) == expected


def test_repairs_double_encoding_at_any_depth(spark):
    # The mojibake in these names is intentional.
    def double_encode(name, depth):
        return (
            double_encode(name.encode().decode("latin-1"), depth - 1) if depth else name
        )

    expected = {
        double_encode(name, depth): (name, depth)
        for name in ("SAÚDE", "É", "– \U0001f3e5")
        for depth in (0, 1, 2, 7)
    }
    unchanged = [
        None,
        "",
        "ASCII ",
        double_encode("É", 1) + "É",
        double_encode("É", 1) + "–",
        "\xed\xa0\x80",
        "\xc0\x80",
    ]
    assert_maps(
        spark,
        text.undo_double_encoding(col("value")),
        expected | {name: (name, 0) for name in unchanged},
    )


def test_detect_encoding(spark):
    expected = {
        b"": "ascii",
        b"abc": "ascii",
        "é".encode(): "utf8",
        "é".encode("utf-8-sig"): "utf8_bom",
        "é".encode("utf-8-sig") + b"\xe9": "latin1",
        b"\xed\xa0\x80": "latin1",
    }
    assert_maps(spark, text.detect_encoding(col("value")), expected, "binary")


def test_extract_hrefs(spark):
    expected = {
        """<A HREF="a"><a href='b'><a href=c/ ><a\n href = " d ">""": [
            "a",
            "b",
            "c/",
            " d ",
        ],
        """<a href=""><a href><a name="x"><a href="x" href="y">""": ["", "", "x"],
        """<a data-href="no" title="> href='no'" hreflang=no href="it's">""": ["it's"],
        """<!-- <a href="no"> --><script>'<a href="no"><!--'</script><style><a href=no></STYLE ><a href=a>""": [
            "a"
        ],
        """<abbr href="no"><link href="no"><img alt="<a href='no'>"> 1 < 2 <a href=a>""": [
            "a"
        ],
        """<a href="a"><!-- never closed <a href="no">""": ["a"],
        """<a href="?a&amp;b&copy=1&amp;amp;&nothing;&">""": [
            "?a&b&copy=1&amp;&nothing;&"
        ],
        """<a href="&#50;025&#x2F;&sol;&eacute&#x1F3E5;&#150;&#0;&#99999999999;">""": [
            "2025//é\U0001f3e5–��"
        ],
        "<!--" + "x" * 500_000 + "--><a " + "b=c " * 100_000 + "href=far>": ["far"],
        "no markup": [],
        None: None,
    }
    assert evaluate(spark, links.extract_hrefs("value"), expected) == list(
        expected.values()
    )
