"""Link extraction from HTML directory listings."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    get,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
)

_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+>"

# Also match comments, scripts, styles and other tags so that anchors inside them are skipped.
# Only an anchor's href attribute is captured.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)",
        r"<style(?=[\s/>]).*?(?:</style(?=[\s/>])|\z)",
        rf"<a(?=[\s/])(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+({_ATTRIBUTE}){_REST_OF_TAG}",
        rf"<[a-z][^\s/>]*+{_REST_OF_TAG}",
    ]
)
_ATTRIBUTE_VALUE = r"""(?s)^[^=]*=\s*(["']?)(.*)\1\z"""

# In an attribute, a name followed by "=" instead of ";" is not an entity, so "?a=1&copy=2" is left unchanged.
_ENTITY = r"^&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"

# Browsers decode numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in range(128, 160)
)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, "[0-9a-fA-F]+", 0)
    decimal_digits = when(entity.rlike("^#[0-9]"), digits).when(
        digits.rlike("^0*.{0,8}$"), conv(digits, 16, 10)
    )
    code_point = decimal_digits.try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        when(
            code_point.between(128, 159),
            substring(lit(_WINDOWS_1252), code_point - 127, 1),
        )
        .when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def _decode_named_entity(entity: Column) -> Column:
    """Look up a named entity in a delimited string. A map of about 2,000 entries would take seconds to plan."""
    lookup = "".join(f"\x01{name}\x02{character}" for name, character in html5.items())
    suffix = call_function(
        "substring_index", lit(lookup), format_string("\x01%s\x02", entity), lit(-1)
    )
    return get(regexp_extract_all(suffix, lit("^[^\x01]+"), 0), 0)


def decode_entities(value: Column) -> Column:
    """Decode HTML entities such as ``&amp;`` and ``&#47;`` in an attribute value."""

    def decode_leading_entity(segment: Column) -> Column:
        entity = regexp_extract(segment, _ENTITY, 1)
        character = when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
            entity != "", _decode_named_entity(entity)
        )
        return coalesce(concat(character, substr(segment, length(entity) + 2)), segment)

    decoded = array_join(transform(split(value, "(?=&)"), decode_leading_entity), "")
    return when(value.contains("&"), decoded).otherwise(value)


def extract_hrefs(page: Column | str) -> Column:
    """Return an array of anchor ``href`` values in document order, decoded but not trimmed or resolved."""
    attributes = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    values = transform(
        attributes, lambda attribute: regexp_extract(attribute, _ATTRIBUTE_VALUE, 2)
    )
    return transform(values, decode_entities)
