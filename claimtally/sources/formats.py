"""Readers for container formats that Spark does not support: ZIP archives and XLSX workbooks.

This module only decodes bytes into lists of strings. Type casting and validation happen in Spark.
"""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import chain
from xml.etree import ElementTree

# Exceptions raised by the standard library's ZIP and XML readers on truncated, corrupt or wrong-format input.
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error)
_ZIP_ERRORS += (EOFError, OSError, OverflowError, RuntimeError, ValueError)
_XML_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

_XML_CHUNK_BYTES = 1 << 16

Reader = Callable[[int], Iterable[bytes]]
"""A callable that yields a file's bytes in chunks of the requested size."""


class CorruptFileError(Exception):
    """Raised when a file's content is unreadable. Any other exception is treated as a job error and fails the job."""


@contextmanager
def damage_from(*faults: type[Exception]) -> Iterator[None]:
    """Re-raise the given exception types as ``CorruptFileError``. Wrap only the parser call that raises them."""
    try:
        yield
    except faults as error:
        raise CorruptFileError(f"{type(error).__name__}: {error}") from error


def open_standalone_file(content: bytes) -> tuple[int, Reader]:
    """Return the size and reader of a file that is not in an archive."""
    return len(content), lambda size: (
        content[start : start + size] for start in range(0, len(content), size)
    )


def _inflate(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, size: int
) -> Iterator[bytes]:
    with damage_from(*_ZIP_ERRORS), archive.open(entry) as member:
        yield from iter(partial(member.read, size), b"")


def zip_members(content: bytes) -> dict[str, tuple[int, Reader]]:
    """Map each file name in a ZIP archive to its size and reader, keeping the last entry for duplicate names."""
    with damage_from(*_ZIP_ERRORS):
        archive = zipfile.ZipFile(io.BytesIO(content))
    files = (entry for entry in archive.infolist() if not entry.filename.endswith("/"))
    return {
        entry.filename: (entry.file_size, partial(_inflate, archive, entry))
        for entry in files
    }


def _get_required_entry(entries: Mapping, name: str | None):
    if name not in entries:
        raise CorruptFileError(f"the workbook lacks {name or 'a sheet'}")
    return entries[name]


def _iter_elements(book: Mapping, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """Yield the elements whose name ends in ``tag``, parsing the XML part incrementally as it is decompressed."""
    parser = ElementTree.XMLPullParser()
    _, read = _get_required_entry(book, part)
    for chunk in chain(read(_XML_CHUNK_BYTES), [b""]):
        with damage_from(*_XML_ERRORS):
            if chunk:
                parser.feed(chunk)
            else:
                parser.close()
            events = list(parser.read_events())
        for _, element in events:
            if element.tag.endswith(tag):
                yield element
                element.clear()


def _read_relationships(book: Mapping, part: str) -> dict[str, str]:
    """Return the target paths of a workbook part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in _iter_elements(
        book, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target", ""))
        ).lstrip("/")
        paths[relationship.get("Id", "")] = paths[
            posixpath.basename(relationship.get("Type", ""))
        ] = path
    return paths


def _parse_rich_text(element: ElementTree.Element, namespace: str) -> str:
    runs = [element, *element.findall(f"{namespace}r")]
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    return (
        re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def iter_workbook_records(content: bytes) -> Iterator[list[str]]:
    """Yield the first worksheet's non-empty rows. Cells are positioned by address because XLSX omits empty cells."""
    book = zip_members(content)
    workbook_path = _get_required_entry(_read_relationships(book, ""), "officeDocument")
    parts = _read_relationships(book, workbook_path)
    sheets = [
        (sheet.tag, sheet.items())
        for sheet in _iter_elements(book, workbook_path, "sheet")
    ]
    tag, attributes = sheets[0] if sheets else ("", ())
    namespace = tag.removesuffix("sheet")
    sheet_path = _get_required_entry(
        parts, next((value for name, value in attributes if name.endswith("}id")), None)
    )
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _parse_rich_text(item, namespace)
            for item in _iter_elements(book, parts["sharedStrings"], f"{namespace}si")
        ]

    for row_index, row in enumerate(
        _iter_elements(book, sheet_path, f"{namespace}row")
    ):
        record, column = [], 0
        for cell in row.findall(f"{namespace}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            value, cell_type = cell.findtext(f"{namespace}v"), cell.get("t")
            if cell_type == "s" and value:
                value = _get_shared_string(shared_strings, value.strip())
            elif cell_type == "inlineStr":
                value = "".join(
                    _parse_rich_text(element, namespace)
                    for element in cell.findall(f"{namespace}is")
                )
            if value:
                record.extend([""] * (column - len(record)))
                record[column - 1] = value
        if row_index == 0 and not (record and row.get("r", "1") == "1"):
            return
        if record:
            yield record


def _get_shared_string(shared_strings: list[str], index: str) -> str:
    if not (index.isdecimal() and len(index) < 20 and int(index) < len(shared_strings)):
        raise CorruptFileError(f"no such shared text: {index}")
    return shared_strings[int(index)]


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        if not "A" <= letter <= "Z" or number > 26 * 27:
            raise CorruptFileError(f"no such cell: {address}")
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
