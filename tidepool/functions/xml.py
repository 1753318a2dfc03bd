"""Escaping text for XML documents with built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five XML entities, '&' first so that later entities are not escaped twice.
XML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")]

# Control characters written as decimal character references: U+0001-U+0008,
# U+000B, U+000C, U+000E-U+001F, U+007F-U+0084 and U+0086-U+009F.  U+0000 is
# dropped; tab, newline, carriage return and U+0085 are kept as they are.
CONTROL_RANGES = [(0x01, 0x08), (0x0B, 0x0C), (0x0E, 0x1F), (0x7F, 0x84), (0x86, 0x9F)]

_CONTROL_CLASS = "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in CONTROL_RANGES) + "]"


def escape_xml(text: Column) -> Column:
    """Text safe to place in an XML attribute or element, escaped exactly once."""
    out = F.replace(text, F.lit("\u0000"), F.lit(""))
    for raw, entity in XML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    with_refs = out
    for low, high in CONTROL_RANGES:
        for code in range(low, high + 1):
            with_refs = F.replace(with_refs, F.lit(chr(code)), F.lit(f"&#{code};"))
    # Most names hold no control character; they skip the long replace chain.
    return F.when(out.rlike(_CONTROL_CLASS), with_refs).otherwise(out)
