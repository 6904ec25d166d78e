"""Split a report file of any size into smaller report files that each fit in a Spark row."""

import codecs
import json
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

from casesift.tasks import ship_module_to_executors

PART_BYTES = 64 << 20

# A value that ends, or fails to parse, within this many characters of the end of the buffer may just be truncated.
LOOKAHEAD = 16
WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def split_report_file(
    open_file: Callable[[], BinaryIO], size: int
) -> Iterator[tuple[int, bytes | None]]:
    """Yield `(first report index, content)` for each part. A file up to `PART_BYTES` is yielded as a single part.

    Larger files are read twice with bounded memory, because the whole file must be validated as one JSON object before
    any of it is used. If validation fails, a single part with `None` content is yielded.
    """
    if size <= PART_BYTES:
        with open_file() as stream:
            yield 0, stream.read()
    elif not _is_well_formed(open_file):
        yield 0, None
    else:
        first_index, reports, part_size = 0, [], 0
        for report in _reports(open_file):
            if part_size >= PART_BYTES:
                yield first_index, _serialize_reports(reports)
                first_index = first_index + len(reports)
                reports = []
                part_size = 0
            reports.append(report)
            part_size += len(report)
        yield first_index, _serialize_reports(reports)


def refuse_constant(constant: str) -> None:
    """Reject NaN and Infinity, which Python accepts but JSON does not. Used as the `parse_constant` hook."""
    raise ValueError(f"{constant} is not JSON")


def _is_well_formed(open_file: Callable[[], BinaryIO]) -> bool:
    try:
        return all(_reports(open_file))
    except (ValueError, RecursionError):
        return False


def _serialize_reports(reports: list[str]) -> bytes:
    return f'{{"results":[{",".join(reports)}]}}'.encode()


def _reports(open_file: Callable[[], BinaryIO]) -> Iterator[str]:
    """Yield the raw JSON of each element of `results`. Raise `ValueError` once the file fails to parse as one object."""
    with open_file() as stream:
        reader = _JsonStreamReader(stream)
        for _ in reader.items("{", "}"):
            key = json.loads(reader.value())
            if not isinstance(key, str) or not reader.skip(":"):
                raise ValueError("expected a key")
            if key == "results" and reader.peek() == "[":
                yield from (reader.value() for _ in reader.items("[", "]"))
            else:
                reader.value()
        if reader.peek():
            raise ValueError("text follows the object")


class _JsonStreamReader:
    """Buffered JSON reader that consumes a stream one value at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._utf8 = codecs.getincrementaldecoder("utf-8")()
        self._parser = json.JSONDecoder(parse_int=float, parse_constant=refuse_constant)
        self._window, self._at = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = WHITESPACE_PATTERN.match(self._window, self._at).end()
            if self._at < len(self._window) or not self._read_more():
                return self._window[self._at : self._at + 1]

    def skip(self, token: str) -> bool:
        """Consume `token` if it comes next, and return whether it did."""
        found = self.peek() == token
        self._at += found
        return found

    def items(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each item between the brackets. The caller must consume the item."""
        if not self.skip(opening):
            raise ValueError(f"expected {opening}")
        has_next = self.peek() != closing
        while has_next:
            yield
            has_next = self.skip(",")
        if not self.skip(closing):
            raise ValueError(f"expected {closing}")

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        while True:
            try:
                end = self._parser.raw_decode(self._window, self._at)[1]
            except json.JSONDecodeError as error:
                truncated = error.pos + LOOKAHEAD > len(
                    self._window
                ) or error.msg.startswith("Unterminated string")
                if not (truncated and self._read_more()):
                    raise
            else:
                if end + LOOKAHEAD <= len(self._window) or not self._read_more():
                    start, self._at = self._at, end
                    return self._window[start:end]

    def _read_more(self) -> bool:
        """Refill the buffer with a block at least as large as its unconsumed text. Return False at EOF."""
        block = self._stream.read(max(PART_BYTES // 16, len(self._window) - self._at))
        text = self._utf8.decode(block, final=not block)
        if block:
            self._window, self._at = self._window[self._at :] + text, 0
        return bool(block)


ship_module_to_executors(__name__)
