"""Fast splitting of whole texts into lower-case words, on UTF-8 bytes."""

from __future__ import annotations

from typing import Iterator

# Words that are looked at together, which bounds the memory that a very long text takes.
WORDS_A_BLOCK = 200_000


def word_table(digits: bool) -> bytes:
    """For ``bytes.translate``: letters become lower case, other ASCII signs blanks; all beyond ASCII counts as letters."""
    kept = (chr(b).lower() if chr(b).isalpha() or digits and chr(b).isdigit() else " " for b in range(128))
    return "".join(kept).encode() + bytes(range(128, 256))


def word_blocks(raw: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of ``raw`` in order, in lists of at most ``WORDS_A_BLOCK``."""
    rest = raw.translate(table)
    while rest:
        words = rest.split(None, WORDS_A_BLOCK)
        rest = words.pop() if len(words) > WORDS_A_BLOCK else b""
        yield words
