"""The directory of a ZIP file, read from its end without touching its members."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = (b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04")
_LONGEST_COMMENT = 0xFFFF
#: What a 32-bit field holds when the true value is in the ZIP64 extra field.
_SEE_ZIP64 = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member of the archive; ``stored`` ones can be read in place."""

    name: str
    stored: bool
    size: int
    header_offset: int


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) < size:
        raise ValueError("the ZIP file ends before its directory says")
    return data


def _directory_place(file: BinaryIO, size: int) -> tuple[int, int]:
    start = max(0, size - 22 - _LONGEST_COMMENT)
    tail = _read(file, start, size - start)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == _LOCATOR64:
        at, = struct.unpack_from("<Q", tail, end - 12)
        record = _read(file, at, 56)
        if record[:4] != _END64:
            raise ValueError("the ZIP64 end-of-directory record is not where its locator says")
        length, offset = struct.unpack_from("<QQ", record, 40)
    return offset, length


def read_directory(file: BinaryIO, size: int) -> list[Member]:
    """The members of the ZIP file of ``size`` bytes, ZIP64 ones included."""
    offset, length = _directory_place(file, size)
    data, at, members = _read(file, offset, length), 0, []
    while at < length:
        if data[at:at + 4] != _ENTRY:
            raise ValueError("a ZIP directory entry is damaged")
        flags, method = struct.unpack_from("<HH", data, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", data, at + 20)
        header, = struct.unpack_from("<I", data, at + 42)
        name = data[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = data[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only the fields that did not fit are here, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == _SEE_ZIP64 else v for v in (full, packed, header))
            extra = extra[4 + n:]
        members.append(Member(name, method == 0, packed, header))
        at += 46 + name_size + extra_size + comment_size
    return members


def data_offset(file: BinaryIO, member: Member) -> int:
    """Where a member's bytes begin in the ZIP file."""
    header = _read(file, member.header_offset, 30)
    if header[:4] != _LOCAL:
        raise ValueError(f"the ZIP member {member.name} is not where the directory says")
    return member.header_offset + 30 + sum(struct.unpack_from("<HH", header, 26))
