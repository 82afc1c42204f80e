"""Buffered reads of arbitrarily large archives inside a task, holding one block in memory at a time."""

import hashlib
import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BLOCK_BYTES = 8 * 1024 * 1024

_LOCATION = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_location(location: str) -> pa.NativeFile:
    """Open a file by the path that Spark reports for it, which has a scheme but is not percent-encoded."""
    scheme, authority, path = _LOCATION.fullmatch(location).groups("")
    file_system, fs_path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
    return file_system.open_input_file(fs_path)


class ArchiveReader:
    """Reads, searches and hashes byte ranges of a file. A sequential scan rereads very little data."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = BLOCK_BYTES) -> None:
        self.size = file.size()
        self._file, self._block_bytes = file, block_bytes
        self._start, self._block = 0, memoryview(b"")

    def read(self, offset: int, n_bytes: int) -> memoryview:
        """Read `n_bytes` bytes starting at `offset`, or fewer at the end of the file."""
        return self._onward(offset, n_bytes)[:n_bytes]

    def find(
        self, pattern: re.Pattern[bytes], offset: int, max_match_bytes: int
    ) -> int | None:
        """Return the offset of the next match, or None. Matches must be at most `max_match_bytes` long."""
        while True:
            # Read ahead so that a subsequent read at the match offset rarely has to reload an earlier block.
            buffer = self._onward(
                offset, max(2 * max_match_bytes, self._block_bytes // 8)
            )
            if match := pattern.search(buffer):
                return offset + match.start()
            if offset + len(buffer) >= self.size:
                return None
            offset += len(buffer) - max_match_bytes

    def sha256(self, start: int, end: int) -> str:
        digest = hashlib.sha256()
        for offset in range(start, end, self._block_bytes):
            digest.update(self.read(offset, min(self._block_bytes, end - offset)))
        return digest.hexdigest()

    def _onward(self, offset: int, min_bytes: int) -> memoryview:
        """Return the buffered data from `offset`, refilling to at least `min_bytes` unless the file ends first."""
        if offset >= self.size:
            return memoryview(b"")
        if offset < self._start or min(
            offset + min_bytes, self.size
        ) > self._start + len(self._block):
            n_bytes = min(max(min_bytes, self._block_bytes), self.size - offset)
            self._start, self._block = offset, memoryview(
                self._file.read_at(n_bytes, offset)
            )
            if len(self._block) < n_bytes:
                raise OSError("An archive became shorter while it was read.")
        return self._block[offset - self._start :]
