"""Streaming line readers for Spark's event log compression codecs.

Spark's file sources cannot read these files: they expect Hadoop's framing for ``.lz4`` and ``.snappy``, do not
support ``.lzf``, and try to split ``.zstd``. Files are decoded one block at a time to limit memory use.
"""

import gzip
import struct
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Magic bytes at the start of each format's frames.
_LZ4_MAGIC = b"LZ4Block"
_LZF_MAGIC = b"ZV"
_SNAPPY_MAGIC = b"\x82SNAPPY\x00"
_LZ4_METHOD_RAW = 0x10
_READ_BYTES, _BATCH_BYTES = 1 << 14, 1 << 22
# No codec writes blocks above this size, so a frame that declares one is corrupt.
_MAX_BLOCK_BYTES = 1 << 26


class CorruptLogError(Exception):
    """Raised when the remainder of a log file cannot be decoded."""


def read_lines(file: BinaryIO, codec: str | None) -> Iterator[pa.Array]:
    """Yield arrays of binary lines. On corrupt or truncated input, yield all preceding complete lines, then raise."""

    def split_lines(data: bytes) -> pa.Array:
        return pc.split_pattern(pa.array([data], pa.binary()), b"\n").flatten()

    buffer = bytearray()
    try:
        for block in _DECODERS[codec](file):
            buffer += block
            if len(buffer) >= _BATCH_BYTES and b"\n" in block:
                complete_lines, _, buffer = buffer.rpartition(b"\n")
                yield split_lines(complete_lines)
    except CorruptLogError:
        if b"\n" in buffer:
            yield split_lines(buffer.rpartition(b"\n")[0])
        raise
    if buffer:
        yield split_lines(buffer.removesuffix(b"\n"))


def _read_uncompressed(file: BinaryIO) -> Iterator[bytes]:
    return iter(partial(file.read, _READ_BYTES), b"")


def _decode_gzip(file: BinaryIO) -> Iterator[bytes]:
    try:
        yield from iter(partial(gzip.GzipFile(fileobj=file).read1, _READ_BYTES), b"")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptLogError(error) from error


def _decode_zstd(file: BinaryIO) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    frame_decoder = None
    for compressed in _read_uncompressed(file):
        while compressed:
            frame_decoder = frame_decoder or decompressor.decompressobj()
            try:
                yield frame_decoder.decompress(compressed)
            except zstandard.ZstdError as error:
                raise CorruptLogError(error) from error
            compressed, frame_decoder = (
                (frame_decoder.unused_data, None)
                if frame_decoder.eof
                else (b"", frame_decoder)
            )
    if frame_decoder:
        raise CorruptLogError("The file ends inside a block.")


def _decode_lz4(file: BinaryIO) -> Iterator[bytes]:
    while _read_frame_magic(file, _LZ4_MAGIC):
        method, compressed_size, size, _ = struct.unpack(
            "<BIII", _read_exactly(file, 13)
        )
        payload = _read_exactly(file, compressed_size)
        yield (
            payload
            if method & _LZ4_METHOD_RAW
            else _decompress_block(payload, size, "lz4_raw")
        )


def _decode_snappy(file: BinaryIO) -> Iterator[bytes]:
    if _read_frame_magic(file, _SNAPPY_MAGIC):
        _read_exactly(file, 8)
    while first_byte := file.read(1):
        compressed = _read_exactly(
            file, int.from_bytes(first_byte + _read_exactly(file, 3), "big")
        )
        varint_length = next(
            (i + 1 for i, byte in enumerate(compressed[:5]) if byte < 0x80), 0
        )
        yield _decompress_block(
            compressed,
            sum(
                (byte & 0x7F) << 7 * i
                for i, byte in enumerate(compressed[:varint_length])
            ),
            "snappy",
        )


def _decode_lzf(file: BinaryIO) -> Iterator[bytes]:
    while _read_frame_magic(file, _LZF_MAGIC):
        is_compressed, stored_size = struct.unpack(">BH", _read_exactly(file, 3))
        size = (
            int.from_bytes(_read_exactly(file, 2), "big")
            if is_compressed
            else stored_size
        )
        block = (
            _decompress_lzf_block(_read_exactly(file, stored_size))
            if is_compressed
            else _read_exactly(file, size)
        )
        if len(block) != size:
            raise CorruptLogError("A block does not have the size that it states.")
        yield block


def _decompress_lzf_block(compressed: bytes) -> bytearray:
    """Decompress an LZF block. Control bytes below 32 start a literal run; all others start a back-reference."""
    block, pos = bytearray(), 0
    while pos < len(compressed):
        control, byte1, byte2 = compressed[pos : pos + 3].ljust(3)
        if control < 32:
            block += compressed[pos + 1 : pos + control + 2]
            pos += control + 2
            continue
        is_long = control >> 5 == 7
        length = (control >> 5) + 2 + byte1 * is_long
        offset = (control & 31) * 256 + (byte2 if is_long else byte1) + 1
        match_bytes = (
            block[-offset : length - offset]
            if length < offset
            else block[-offset:] * (length // offset + 1)
        )
        block += match_bytes[:length]
        pos += 2 + is_long
    return block


def _read_frame_magic(file: BinaryIO, magic: bytes) -> bool:
    header = file.read(len(magic))
    if header not in (magic, b""):
        raise CorruptLogError("A block does not start as the file's codec starts one.")
    return bool(header)


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    content = file.read(min(size, _MAX_BLOCK_BYTES))
    if len(content) < size:
        raise CorruptLogError("The file ends inside a block.")
    return content


def _decompress_block(compressed: bytes, size: int, codec: str) -> bytes:
    try:
        return pa.decompress(
            compressed, min(size, _MAX_BLOCK_BYTES), codec, asbytes=True
        )
    except (OSError, pa.ArrowInvalid) as error:
        raise CorruptLogError(error) from error


_DECODERS = {
    None: _read_uncompressed,
    "gz": _decode_gzip,
    "lz4": _decode_lz4,
    "lzf": _decode_lzf,
    "snappy": _decode_snappy,
    "zstd": _decode_zstd,
}
