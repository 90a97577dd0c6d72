"""Words of whole texts, as bytes, with only A to Z lower-cased.

Texts come as UTF-8, whose bytes above 127 all belong to characters outside ASCII.
Words are cut from blocks of a text, so a very long one needs no more memory than
others.
"""

from __future__ import annotations

from collections.abc import Iterator

LOWER = bytes(range(256)).lower()
#: Letters, digits and everything outside ASCII make words; all else separates them.
LETTERS_AND_DIGITS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER)
#: Only white space separates words.
VISIBLE = bytes(32 if chr(c) in "\t\n\v\f\r " else c for c in LOWER)


def word_blocks(text: bytes | None, alphabet: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about ``size`` bytes; null has none."""
    clean, start = (text or b"").translate(alphabet), 0
    while start < len(clean):
        end = clean.find(b" ", start + size)
        end = len(clean) if end < 0 else end
        if words := clean[start:end].split():
            yield words
        start = end
