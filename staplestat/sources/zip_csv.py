"""Decode a zipped CSV export in blocks. Runs inside tasks because Spark has no ZIP data source."""

import codecs
import csv
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import csv as arrow_csv

from staplestat.sources.tables import CSV_COLUMNS

# The archive member holding export metadata, and the field values parsed as null.
METADATA_MEMBER = "metadata.csv"
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")

BLOCK_BYTES = 1 << 20

# Matches text up to an unterminated quoted field. A quote only opens a quoted field at the start of a field.
_BALANCED_QUOTES_PATTERN = re.compile(
    rb'(?:[^"]++|(?<=[,\r\n])"(?:[^"]++|"")*+"|(?<![,\r\n])")*+'
)

_DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableArchiveError(Exception):
    """Raised when an archive is invalid and all its records must be discarded. The message gives the reason."""


def read_blocks(file: BinaryIO, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Yield blocks of a seekable archive's single data CSV as Arrow tables of strings, in file order.

    An error can surface as late as the last block, so exhaust the iterator before treating any block as valid.
    """
    try:
        archive, header = zipfile.ZipFile(file), None
        with archive.open(_find_data_member(archive)) as stream:
            for chunk in _split_at_record_boundaries(stream, block_bytes):
                block = _parse_csv_block(chunk, header)
                header = block.column_names
                if sorted(header) != sorted(CSV_COLUMNS):
                    raise UnreadableArchiveError(f"unexpected header {header}")
                yield block.select(CSV_COLUMNS)
        if header is None:
            raise UnreadableArchiveError("the data CSV has no header")
    except UnicodeDecodeError as error:
        raise UnreadableArchiveError(f"not UTF-8: {error.reason}") from error
    except _DECODING_ERRORS as error:
        raise UnreadableArchiveError(str(error) or type(error).__name__) from error


def read_metadata(file: BinaryIO) -> Iterator[list[list[str]]]:
    """Yield blocks of name-value pairs from the two-field records in a valid archive's metadata.

    Yields nothing if the metadata member is missing, duplicated, or not entirely valid UTF-8 CSV.
    """
    archive = zipfile.ZipFile(file)
    if archive.namelist().count(METADATA_MEMBER) != 1:
        return
    try:
        with archive.open(METADATA_MEMBER) as stream:
            deque(_split_at_record_boundaries(stream, BLOCK_BYTES), maxlen=0)
    except (UnicodeDecodeError, UnreadableArchiveError):
        return
    csv.field_size_limit(sys.maxsize)
    with archive.open(METADATA_MEMBER) as stream:
        for chunk in _split_at_record_boundaries(stream, BLOCK_BYTES):
            yield [
                fields
                for fields in csv.reader(io.StringIO(chunk.decode(), newline=""))
                if len(fields) == 2
            ]


def _find_data_member(archive: zipfile.ZipFile) -> zipfile.ZipInfo:
    """Return the single data CSV member, reading all other members to verify their checksums."""
    data_members = []
    for member in archive.infolist():
        if member.filename.endswith(".csv") and member.filename != METADATA_MEMBER:
            data_members.append(member)
            continue
        with archive.open(member) as stream:
            while stream.read(BLOCK_BYTES):
                pass
    if len(data_members) != 1:
        raise UnreadableArchiveError(
            f"{len(data_members)} data CSV members instead of one"
        )
    return data_members[0]


def _split_at_record_boundaries(
    stream: zipfile.ZipExtFile, block_bytes: int
) -> Iterator[bytes]:
    """Split the stream into chunks at line breaks outside quoted fields. Each chunk is prefixed with a newline."""
    if stream.peek(3).startswith(codecs.BOM_UTF8):
        stream.read(3)
    while block := stream.read(block_bytes) + stream.readline():
        buffer, offset = bytearray(b"\n" + block), 0
        while (offset := _BALANCED_QUOTES_PATTERN.match(buffer, offset).end()) < len(
            buffer
        ):
            # Continue line by line, increasing the read size as the unterminated field grows.
            continuation = stream.read((len(buffer) - offset) // 16) + stream.readline()
            if not continuation:
                raise UnreadableArchiveError("a quoted field is never closed")
            buffer += continuation
        if buffer.decode("utf-8").strip("\r\n"):
            yield bytes(buffer)


def _parse_csv_block(chunk: bytes, header: list[str] | None) -> pa.Table:
    column_types = dict.fromkeys(CSV_COLUMNS, pa.string())
    return arrow_csv.read_csv(
        pa.py_buffer(chunk + b"\n"),
        arrow_csv.ReadOptions(
            column_names=header, block_size=len(chunk) + 2, use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=column_types,
            null_values=MISSING_TOKENS,
            strings_can_be_null=True,
        ),
    )
