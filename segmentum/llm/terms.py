"""Splitting whole texts into words at C speed, a bounded number of words at a time."""

from __future__ import annotations

from collections.abc import Iterator

# Bytes of text that are split at once.
SLICE = 1 << 20


def _table(digits: bool) -> bytes:
    """Bytes as they count in words: A-Z as a-z, everything that ends a word as a blank."""
    def counted(byte: int) -> int:
        if 65 <= byte <= 90:
            return byte + 32
        return byte if byte >= 128 or 97 <= byte <= 122 or digits and 48 <= byte <= 57 else 32

    return bytes(map(counted, range(256)))


# Words of letters, and words of letters and digits; all characters beyond ASCII count as letters.
LETTERS, ALPHANUMERIC = _table(digits=False), _table(digits=True)


def word_slices(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that cover about SLICE bytes each."""
    data, start = (text or "").encode().translate(table), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
