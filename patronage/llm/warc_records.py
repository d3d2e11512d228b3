"""Parse and serialize WARC 1.0 and 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def payload_digest(payload: bytes) -> str:
    """Return the payload digest in WARC format: ``sha1:`` followed by uppercase base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize non-null fields as ``Name: value`` lines, percent-encoding any embedded line breaks."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return "".join(
        f"{line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)}\r\n"
        for line in lines
    ).encode()


def parse_fields(content: bytes) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines into ordered (name, value) pairs, unfolding continuation lines."""
    lines = _FOLDED_LINE_PATTERN.sub(" ", content.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in parts if colon
    ]


def format_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete record, including its version line and Content-Length header."""
    return (
        b"WARC/1.1\r\n"
        + format_fields([*fields, ("Content-Length", len(block))])
        + b"\r\n"
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Stream records one at a time, yielding the header values keyed by lowercase name and the content block."""
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/1."):
            raise DamagedArchiveError(f"A record begins with {version_line[:40]!r}")
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        header = defaultdict(list)
        for name, value in parse_fields(b"".join(lines)):
            header[name.lower()].append(value)
        length = "".join(header["content-length"][:1])
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise DamagedArchiveError(
                "A record has no valid Content-Length or ends before it"
            )
        yield dict(header), block


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, without the terminating blank line, and its raw body."""
    separator = _END_OF_HEAD.search(message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )
