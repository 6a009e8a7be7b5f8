"""Find and read stored members of ZIP files by byte ranges, without unpacking them.

Only the directory at a file's end and the wanted ranges are read, so members of
any size can be used in place.  ZIP64 directories are understood.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

_END, _END64, _LOCATOR64, _ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"


@dataclass(frozen=True)
class StoredMember:
    name: str
    data_start: int
    size: int


def _read(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the file ends before byte {start + size}")
    return data


def stored_members(file) -> list[StoredMember]:
    """The members of an open, seekable ZIP file, in directory order.

    A compressed member raises an error, as its bytes cannot be read in place.
    """
    file.seek(0, 2)
    total = file.tell()
    tail_start = max(0, total - 65_557)
    tail = _read(file, tail_start, total - tail_start)
    at = tail.rfind(_END)
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (size, start):
        locator = _read(file, tail_start + at - 20, 20)
        if locator[:4] == _LOCATOR64:
            end64 = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            if end64[:4] != _END64:
                raise ValueError("damaged ZIP64 directory")
            count, size, start = struct.unpack_from("<QQQ", end64, 32)
    directory, at, members = _read(file, start, size), 0, []
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # the 64-bit values stand in for those that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + length :]
        if method != 0:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        n_name_here, n_extra_here = struct.unpack_from("<HH", _read(file, header, 30), 26)
        members.append(StoredMember(name, header + 30 + n_name_here + n_extra_here, plain))
        at += 46 + n_name + n_extra + n_comment
    return members
