"""Text normalization for name matching, encoding detection and mojibake repair."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    decode,
    encode,
    greatest,
    is_valid_utf8,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    translate,
    try_validate_utf8,
    upper,
    url_decode,
    when,
)

# No code point above this one decomposes into an ASCII letter or digit.
_LAST_ACCENTED_LETTER = 0x212B


@cache
def _base_letters() -> tuple[str, str]:
    """Return all characters whose NFD form starts with an ASCII letter, and the corresponding base letters."""
    bases = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, _LAST_ACCENTED_LETTER + 1))
    }
    letters = {
        char: base for char, base in bases.items() if re.fullmatch("[A-Za-z]", base)
    }
    return "".join(letters), "".join(letters.values())


def fold(text: Column) -> Column:
    """Normalize text for matching: strip accents, keep only ASCII letters and digits, and convert to uppercase."""
    is_ascii = length(text) == octet_length(text)
    unaccented = when(is_ascii, text).otherwise(translate(text, *_base_letters()))
    return upper(regexp_replace(unaccented, "[^A-Za-z0-9]+", ""))


def decode_path(path: Column) -> Column:
    """Percent-decode a path from Spark's file metadata, preserving plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def count_high_bytes(content: Column) -> Column:
    """Count the bytes above 127. Each takes two bytes when transcoded from Latin-1 to UTF-8."""
    return (octet_length(decode(content, "ISO-8859-1")) - length(content)).cast(
        "bigint"
    )


def detect_encoding(content: Column) -> Column:
    """Detect the encoding from the full content: ``ascii``, ``utf8_bom``, ``utf8`` or ``latin1``."""
    return (
        when(count_high_bytes(content) == 0, "ascii")
        .when(~is_valid_utf8(content.cast("string")), "latin1")
        .when(F.hex(substring(content, 1, 3)) == "EFBBBF", "utf8_bom")
        .otherwise("utf8")
    )


def undo_double_encoding(text: Column) -> Column:
    """Repair UTF-8 decoded as Latin-1 one or more times, returning a struct of ``text`` and ``n_repairs``.

    Each repair at least halves the number of non-ASCII characters, so log2(length) iterations are enough.
    """

    def make_state(current: Column, n_repairs: Column) -> Column:
        return struct(current.alias("text"), n_repairs.alias("n_repairs"))

    def repair(acc: Column, _: Column) -> Column:
        current = acc["text"]
        is_accented_latin1 = current.rlike(r"^[\x00-\x7F]*+[\x00-\xFF]++\z")
        decoded = when(
            is_accented_latin1,
            try_validate_utf8(encode(current, "ISO-8859-1").cast("string")),
        )
        return when(decoded.isNull(), acc).otherwise(
            make_state(decoded, acc["n_repairs"] + 1)
        )

    max_repairs = ceil(log2(greatest(length(text), lit(2))))
    return aggregate(sequence(lit(1), max_repairs), make_state(text, lit(0)), repair)
