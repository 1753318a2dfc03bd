"""Plain words of a text, split by one table over its UTF-8 bytes.

A word is a run of digits, letters and non-ASCII characters; A-Z count as lower case.
"""

from __future__ import annotations

import pyarrow as pa

CASE = ord("a") - ord("A")


def translated(byte: int) -> int:
    """The byte itself if words hold it, its lower case for A-Z, and a blank for all others."""
    if ord("A") <= byte <= ord("Z"):
        return byte + CASE
    return byte if byte > 0x7F or chr(byte).isalnum() else ord(" ")


TABLE = bytes(translated(byte) for byte in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for null."""
    return (text or b"").translate(TABLE).split()


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The bytes of a text column."""
    return texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()).to_pylist()
