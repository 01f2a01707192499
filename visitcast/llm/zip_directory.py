"""List and read ZIP members using range reads of the central directory. Supports ZIP64."""

import struct
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_TAG = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_CHUNK_BYTES = 1 << 20


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError("The ZIP directory is damaged.")
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# ZIP record signatures and struct formats; ``x`` skips unused bytes.
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_EOCD = _RecordLayout(b"PK\x05\x06", "<6xHIIH")


class Member(NamedTuple):
    """A ZIP archive member. Its ``stored_size`` bytes follow a variable-length header at ``header_offset``."""

    name: str
    method: int
    crc32: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members in the central directory. Raise ``ValueError`` if the file is corrupt or encrypted."""
    count, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        (
            flags,
            method,
            crc32,
            stored_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        name_end = pos + _CENTRAL_DIRECTORY_HEADER.size + lengths[0]
        name = directory[pos + _CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        if flags & 1:
            raise ValueError(f"The member {name} is encrypted.")
        _, stored_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, stored_size, header_offset],
            directory[name_end : name_end + lengths[1]],
        )
        members.append(Member(name, method, crc32, stored_size, header_offset))
        pos += _CENTRAL_DIRECTORY_HEADER.size + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Read the member's data offset from its local header, whose extra field may differ from the directory's."""
    lengths = _LOCAL_HEADER.unpack(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + sum(lengths)


def read_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, verifying its CRC-32 after the last one."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} uses the unknown compression method {member.method}."
        )
    start = read_data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, _CHUNK_BYTES)
    )
    crc32 = 0
    for chunk in (
        decompress_chunks(chunks, -zlib.MAX_WBITS)
        if member.method == DEFLATED
        else chunks
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"The member {member.name} fails its checksum.")


def decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in the zlib format selected by ``window_bits``."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def _locate_directory(file: pa.NativeFile) -> Sequence[int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _LONGEST_COMMENT
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_pos = max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    # The signature can also appear in the archive comment; the real EOCD record's comment ends at EOF.
    while (eocd_pos := tail.rfind(_EOCD.signature, 0, eocd_pos)) >= 0:
        *directory_info, comment_length = _EOCD.unpack(tail, eocd_pos)
        if eocd_pos + _EOCD.size + comment_length != len(tail):
            continue
        if eocd_pos < _ZIP64_EOCD_LOCATOR.size or not tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, eocd_pos - _ZIP64_EOCD_LOCATOR.size
        ):
            return directory_info
        (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(
            tail, eocd_pos - _ZIP64_EOCD_LOCATOR.size
        )
        return _ZIP64_EOCD.unpack(file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset))
    raise ValueError("The file has no ZIP directory; it may be cut short.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values
