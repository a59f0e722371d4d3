"""Decode files within a Spark task and return their records as Arrow batches of bounded size.

This module, ``delimited`` and ``formats`` are serialized to the executors by value, so they must not import any
other module from this package.
"""

import codecs
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimtally.sources import delimited, formats
from claimtally.sources.formats import CorruptFileError, Reader

_RECORD_TYPE = pa.struct([("row_no", pa.int64()), ("fields", pa.list_(pa.string()))])
_NO_RECORDS = pa.array([], _RECORD_TYPE)
BLOCK_FIELDS = pa.schema(
    [
        ("member_name", pa.string()),
        ("n_bytes", pa.int64()),
        ("file_format", pa.string()),
        ("problem", pa.string()),
        ("header", pa.list_(pa.string())),
        ("n_records", pa.int64()),
        ("block_no", pa.int32()),
        ("piece_no", pa.int32()),
        ("piece", pa.binary()),
        ("records", pa.list_(_RECORD_TYPE)),
    ]
)

_CHUNK_BYTES = 1 << 19
_PARTS_HELD_PLAIN = 64


def opens_as_zip(contents: pa.Array) -> pa.Array:
    """Return whether each value is a ZIP archive with a readable member list, without decompressing it."""

    def is_readable_zip(content: bytes) -> bool:
        try:
            formats.zip_members(content)
        except CorruptFileError:
            return False
        return True

    return pa.array(
        [is_readable_zip(content.as_py()) for content in contents], pa.bool_()
    )


def _with_lineage(batch: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    records = [block.get("records", _NO_RECORDS) for block in blocks]
    lists = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, records)], dtype=np.int32), pa.concat_arrays(records)
    )
    lineage = batch.select(range(batch.num_columns - 2)).take(
        [block["origin"] for block in blocks]
    )
    meta = pa.RecordBatch.from_pylist(
        blocks, BLOCK_FIELDS.remove(len(BLOCK_FIELDS) - 1)
    )
    return pa.record_batch(
        [*lineage.columns, *meta.columns, lists],
        names=lineage.schema.names + BLOCK_FIELDS.names,
    )


def _place(header: list[str], names: Sequence[str]) -> int:
    return next((header.index(name) for name in names if name in header), -1)


def _serialize_records(records: pa.StructArray) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, pa.schema(_RECORD_TYPE), options=options) as writer:
        writer.write(pa.RecordBatch.from_struct_array(records))
    return sink.getvalue()


def _deserialize_records(held: pa.StructArray | pa.Buffer) -> pa.StructArray:
    return (
        pa.ipc.open_stream(held).read_next_batch().to_struct_array()
        if isinstance(held, pa.Buffer)
        else held
    )


@dataclass(frozen=True)
class Decoder:
    """Configurable file decoder. ``decode`` is a ``mapInArrow`` function over rows of (..., name, content).

    ``columns`` lists the header aliases of each column to select, in priority order; other fields are dropped.
    Text files larger than ``piece_bytes``, if set, are split into pieces for other tasks to decode. Splitting
    requires an ``encoding`` that is ASCII-compatible for separators, quotes and line endings.
    """

    encoding: str = "iso-8859-1"
    zipped: bool = False
    file_format: str | None = None
    columns: Sequence[Sequence[str]] | None = None
    with_records: bool = True
    mentioning: str | None = None
    block_records: int = 20_000
    piece_bytes: int | None = None

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode files into blocks of records. Every file produces at least one block, which reports its outcome."""
        for batch in batches:
            blocks, n_buffered = [], 0
            for block in self._blocks(self._files(*batch.columns[-2:])):
                blocks.append(block)
                n_buffered += 1 + len(block.get("records", ()))
                if n_buffered >= self.block_records or "piece" in block:
                    yield _with_lineage(batch, blocks)
                    blocks, n_buffered = [], 0
            if blocks:
                yield _with_lineage(batch, blocks)

    def _files(
        self, names: pa.Array, contents: pa.Array
    ) -> Iterator[tuple[dict, Reader | None]]:
        """Yield each file's metadata and reader. The reader is None for corrupt archives and unsupported formats."""
        for row_index, (name, cell) in enumerate(zip(names.to_pylist(), contents)):
            meta = {"origin": row_index, "block_no": 0}
            content = cell.as_py()
            try:
                files = (
                    formats.zip_members(content)
                    if self.zipped
                    else {name: formats.open_standalone_file(content)}
                )
            except CorruptFileError as error:
                yield meta | {"problem": str(error)}, None
                continue
            for file_name, (n_bytes, read) in files.items():
                suffix = re.search(r"\.(csv|txt|xlsx)\Z", file_name)
                fmt = self.file_format or (suffix and suffix[1])
                yield meta | {
                    "member_name": file_name,
                    "n_bytes": n_bytes,
                    "file_format": fmt,
                }, fmt and read

    def _blocks(self, files: Iterable[tuple[dict, Reader | None]]) -> Iterator[dict]:
        """Yield each file's blocks. Small text files are parsed in chunk-sized batches to reduce per-file overhead."""
        small_files, buffered_bytes = defaultdict(list), 0
        for meta, read in files:
            separator = delimited.SEPARATORS.get(meta.get("file_format"))
            try:
                if not read:
                    yield meta
                elif (
                    separator
                    and self.piece_bytes
                    and meta["n_bytes"] > self.piece_bytes
                ):
                    meta |= {"piece_no": -1, "piece": b""}
                    yield from (meta | piece for piece in self._pieces(read, separator))
                elif separator and meta["n_bytes"] <= _CHUNK_BYTES:
                    text = b"".join(self._as_utf8(read))
                    small_files[separator].append((meta, text))
                    buffered_bytes += len(text)
                else:
                    parts = (
                        self._text_parts(read, separator)
                        if separator
                        else self._workbook_parts(read)
                    )
                    yield from self._from_parts(meta, parts)
            except CorruptFileError as error:
                yield meta | {"problem": str(error)}
            if buffered_bytes >= _CHUNK_BYTES:
                yield from self._from_short_texts(small_files)
                small_files, buffered_bytes = defaultdict(list), 0
        yield from self._from_short_texts(small_files)

    def _pieces(self, read: Reader, separator: str) -> Iterator[dict]:
        chunks = iter(read(self.piece_bytes))
        byte_order_mark = "".encode(self.encoding)
        chunks_without_bom = chain(
            [next(chunks, b"").removeprefix(byte_order_mark)], chunks
        )
        for piece_no, piece in enumerate(
            delimited.pieces(chunks_without_bom, separator)
        ):
            yield {"piece_no": piece_no, "piece": byte_order_mark + piece}

    def _as_utf8(self, read: Reader) -> Iterator[bytes]:
        decoder = codecs.getincrementaldecoder(self.encoding)()
        for chunk in chain(read(_CHUNK_BYTES), [b""]):
            with formats.damage_from(UnicodeError):
                text = decoder.decode(chunk, final=not chunk)
            yield text.encode()

    def _text_parts(self, read: Reader, separator: str) -> Iterator[pa.LargeListArray]:
        for piece in delimited.pieces(self._as_utf8(read), separator):
            records, _, [error] = delimited.parse([piece], separator)
            if error:
                raise CorruptFileError(error)
            yield records

    def _workbook_parts(self, read: Reader) -> Iterator[pa.LargeListArray]:
        rows = formats.iter_workbook_records(b"".join(read(_CHUNK_BYTES)))
        if not (header := next(rows, None)):
            raise CorruptFileError("there is no header")
        row_batches = iter(lambda: list(islice(rows, self.block_records)), [])
        for row_batch in chain([next(row_batches, [])], row_batches):
            yield pa.array([header, *row_batch], pa.large_list(pa.large_string()))

    def _from_short_texts(
        self, small_files: Mapping[str, list[tuple[dict, bytes]]]
    ) -> Iterator[dict]:
        for separator, files in small_files.items():
            records, sizes, errors = delimited.parse(
                [text for _, text in files], separator
            )
            selections = self._select(records, sizes[sizes > 0])
            for (meta, _), size, error in zip(files, sizes.tolist(), errors):
                if error:
                    yield meta | {"problem": error}
                else:
                    header, selected = next(selections)
                    yield from self._in_blocks(
                        meta | {"header": header, "n_records": size - 1}, [selected]
                    )

    def _from_parts(
        self, meta: dict, parts: Iterable[pa.LargeListArray]
    ) -> Iterator[dict]:
        """Buffer all parts before returning blocks, so a corrupt file emits no records. Compress large buffers."""
        buffered, n_records = [], 0
        for records in parts:
            [(header, selected)] = self._select(
                records, np.array([len(records)]), n_records
            )
            buffered.append(
                _serialize_records(selected)
                if len(buffered) >= _PARTS_HELD_PLAIN
                else selected
            )
            n_records += len(records) - 1
        return self._in_blocks(
            meta | {"header": header, "n_records": n_records},
            map(_deserialize_records, buffered),
        )

    def _in_blocks(self, meta: dict, parts: Iterable[pa.StructArray]) -> Iterator[dict]:
        blocks = (
            part.slice(i, self.block_records)
            for part in parts
            for i in range(0, len(part), self.block_records)
        )
        for block_no, block in enumerate(chain([next(blocks, _NO_RECORDS)], blocks)):
            yield meta | {"block_no": block_no, "records": block}

    def _select(
        self, records: pa.LargeListArray, sizes: np.ndarray, row_offset: int = 0
    ) -> Iterator[tuple[list[str], pa.StructArray]]:
        """Split records into groups of ``sizes``. Yield each header with its numbered, filtered and projected rows."""
        starts = np.cumsum(sizes) - sizes
        headers = records.take(starts).to_pylist()
        groups = np.repeat(np.arange(len(sizes)), sizes)
        row_no = np.arange(len(records)) - starts[groups]
        offsets = records.offsets.to_numpy()
        mask = (row_no > 0) & self.with_records
        if self.mentioning is not None:
            matches = pc.equal(
                records.values[: offsets[-1]],
                pa.scalar(self.mentioning, pa.large_string()),
            )
            mask &= np.logical_or.reduceat(np.asarray(matches), offsets[:-1])
        if self.columns is None:
            fields = records.filter(mask).cast(_RECORD_TYPE["fields"].type)
        else:
            col_idx = np.array(
                [
                    [_place(header, names) for names in self.columns]
                    for header in headers
                ]
            )[groups[mask]]
            indices = offsets[:-1][mask, None] + col_idx
            is_missing = (col_idx < 0) | (indices >= offsets[1:][mask, None])
            values = records.values.take(
                pa.array(indices.ravel(), mask=is_missing.ravel())
            ).cast(pa.string())
            fields = pa.ListArray.from_arrays(
                np.arange(len(indices) + 1, dtype=np.int32) * len(self.columns), values
            )
        numbered = pa.StructArray.from_arrays(
            [row_no[mask] + row_offset, fields], fields=list(_RECORD_TYPE)
        )
        counts = np.bincount(groups[mask], minlength=len(sizes))
        yield from zip(
            headers,
            map(numbered.slice, (np.cumsum(counts) - counts).tolist(), counts.tolist()),
        )
