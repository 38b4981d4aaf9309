"""Normalised words of UTF-8 texts."""

from __future__ import annotations

import re

#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Lower-cases A-Z and turns every byte outside a word into a space.
_TO_WORDS = bytes(c if WORD.fullmatch(bytes([c])) else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of ``text`` in order, with A-Z lower-cased."""
    return text.translate(_TO_WORDS).split()
