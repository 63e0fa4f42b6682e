"""Splitting texts as the tokenizers library's byte-pair encoders do, and a memory of encoded pieces.

A byte-pair encoder first splits a text by a pattern and then encodes each piece on its own. Most
pieces of a corpus repeat, so their encodings are kept and looked up.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

from tokenizers import Tokenizer

#: So many encoded pieces are kept in a Python process, those seen first. They include the common ones.
KEPT_PIECES = 300_000



def _ranges(codes: list[int]) -> str:
    """Sorted code points as ranges for a regular expression."""
    starts = [c for c in codes if c - 1 not in codes]
    ends = [c for c in codes if c + 1 not in codes]
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(starts, ends))


#: Latin letters and common punctuation, on whose classes all Unicode tables agree. Capitals whose small
#: letters lie elsewhere are left out. Texts with other characters, or with what may be a special
#: token, are left to the library as a whole.
_LATIN = [c for c in range(0x250) if not 0x1C <= c < 0x20 and max(chr(c).lower()) < "\u0250"]
_PLAIN = re.compile(rf"[{_ranges(_LATIN)}\u2010-\u2027\u20ac]*")


def is_plain(text: str) -> bool:
    return "<|" not in text and _PLAIN.fullmatch(text) is not None


def character_class(category: str) -> str:
    """The plain characters of a Unicode category, as ranges for a regular expression."""
    return _ranges([c for c in range(0x250) if unicodedata.category(chr(c))[0] == category])


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a .json file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level encoders write each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceMemory(dict):
    """Encodings by piece of text, made by `encode` on first sight."""

    def __init__(self, encode: Callable[[str], object]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> object:
        found = self._encode(piece)
        if len(self) < KEPT_PIECES:
            self[piece] = found
        return found
