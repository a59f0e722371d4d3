"""Parse delimited text into Arrow lists of fields using vectorized byte operations, with no per-record Python.

Spark's and Arrow's CSV readers can't be used here: files arrive as binary column values, each with its own header,
records may have fewer fields than the header, and a lone carriage return is field data.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

SEPARATORS = {"csv": ";", "txt": "\t"}

_QUOTE, _LF, _CR = b'"\n\r'
# Sentinel appended to every input. It closes any open quote, and parses as a separate line only if none was open.
_END_OF_TEXT = b'\r\n-"\n'


def _find_quote_positions(
    data: np.ndarray, separator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the alternating start and end positions of quoted sections, and the positions of non-literal quotes.

    Consecutive quotes form a run. An even-length run leaves the quoting state unchanged. An odd-length run toggles
    it where a field could start; elsewhere it closes a section or is literal, so the state after it is unquoted.
    """
    quotes = np.flatnonzero(data == _QUOTE)
    prev_bytes = data[quotes - 1]
    leading = (prev_bytes == ord(separator)) | (prev_bytes == _LF) | (quotes == 0)
    if leading[::2].all():
        # Fast path for the common case: paired quotes around fields with no embedded quotes.
        return quotes, quotes
    run_indices = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
    starts = quotes[run_indices]
    lengths = np.diff(run_indices, append=len(quotes))
    leading = leading[run_indices]
    is_odd = lengths & 1 == 1
    toggles = np.cumsum(is_odd & leading)
    is_open = np.append(
        False, (toggles - np.maximum.accumulate(toggles * (is_odd & ~leading))) & 1 == 1
    )
    n_literal = np.where(
        is_open[:-1], lengths >> 1, np.where(leading, (lengths - 1) >> 1, lengths)
    )
    return (
        starts[np.diff(is_open)],
        quotes[quotes >= np.repeat(starts + n_literal, lengths)],
    )


def _find_unquoted_positions(mask: np.ndarray, quote_bounds: np.ndarray) -> np.ndarray:
    """Return the positions selected by ``mask`` that are outside quoted sections."""
    positions = np.flatnonzero(mask)
    return positions[np.searchsorted(quote_bounds, positions) & 1 == 0]


def _lines(
    data: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per line, its terminator's index in ``ends``, whether it ends in CRLF, and whether it is non-empty."""
    eol_indices = np.flatnonzero(data[ends] == _LF)
    has_cr = data[np.maximum(ends[eol_indices] - 1, 0)] == _CR
    return eol_indices, has_cr, np.diff(ends[eol_indices], prepend=-1) > 1 + has_cr


def parse(
    texts: Sequence[bytes], separator: str
) -> tuple[pa.LargeListArray, np.ndarray, list[str]]:
    """Parse a batch of delimited UTF-8 inputs.

    Returns the non-empty records of all valid inputs, including headers; the record count per input; and an error
    message per input, which is empty on success.
    """
    data = np.frombuffer(_END_OF_TEXT.join([*texts, b""]), np.uint8)
    quote_bounds, syntax_quotes = _find_quote_positions(data, separator)
    field_ends = _find_unquoted_positions(
        (data == ord(separator)) | (data == _LF), quote_bounds
    )
    eol_indices, has_cr, is_record = _lines(data, field_ends)
    is_text = np.ones(len(data), bool)
    is_text[field_ends] = is_text[syntax_quotes] = is_text[
        field_ends[eol_indices[has_cr]] - 1
    ] = False
    delimiter_lengths = np.ones(len(field_ends), np.int64)
    delimiter_lengths[eol_indices[has_cr]] = 2
    offsets = np.append(
        0,
        field_ends
        + 1
        - np.cumsum(delimiter_lengths)
        - np.searchsorted(syntax_quotes, field_ends),
    )
    fields = pa.LargeStringArray.from_buffers(
        len(field_ends), pa.py_buffer(offsets), pa.py_buffer(data[is_text])
    )
    line_offsets = np.append(0, eol_indices + 1)

    line_ends = field_ends[eol_indices]
    sentinel_lines = np.searchsorted(
        line_ends, np.cumsum([len(text) + len(_END_OF_TEXT) for text in texts]) - 1
    )
    is_record[sentinel_lines] = False
    text_ids = np.repeat(np.arange(len(texts)), np.diff(sentinel_lines, prepend=-1))
    row_counts = np.bincount(text_ids[is_record], minlength=len(texts))
    field_counts = np.diff(line_offsets)[is_record]
    has_extra_fields = (
        field_counts
        > field_counts[(np.cumsum(row_counts) - row_counts)[text_ids[is_record]]]
    )
    error_masks = {
        "a quote is never closed": np.diff(line_ends, prepend=-1)[sentinel_lines]
        != len(_END_OF_TEXT.lstrip()),
        "there is no header": row_counts == 0,
        "a record is longer than the header": np.bincount(
            text_ids[is_record], has_extra_fields, len(texts)
        )
        > 0,
    }
    errors = np.select(list(error_masks.values()), list(error_masks), "")
    lines = pa.LargeListArray.from_arrays(line_offsets, fields)
    is_valid = is_record & (errors == "")[text_ids]
    records = (
        lines[: is_valid.sum()]
        if is_valid[: is_valid.sum()].all()
        else lines.filter(is_valid)
    )
    return records, row_counts * (errors == ""), errors.tolist()


def pieces(chunks: Iterable[bytes], separator: str) -> Iterator[bytes]:
    """Split text into independently parsable pieces, each with the header and about one chunk of records."""
    header, pending, n_scanned = b"", [], 0
    for chunk in chunks:
        pending.append(chunk)
        # Rescan a record that spans many chunks only after the buffer has doubled in size.
        if sum(map(len, pending)) < 2 * n_scanned:
            continue
        text = b"".join(pending)
        data = np.frombuffer(text, np.uint8)
        line_ends = _find_unquoted_positions(
            data == _LF, _find_quote_positions(data, separator)[0]
        )
        eol_indices, _, is_record = _lines(data, line_ends)
        if len(record_ends := line_ends[eol_indices[is_record]] + 1):
            yield header + text[: record_ends[-1]]
            header = header or text[: record_ends[0]]
            text = text[record_ends[-1] :]
        pending, n_scanned = [text], len(text)
    yield b"".join([header, *pending])
