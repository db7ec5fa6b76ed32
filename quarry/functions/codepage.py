"""Decoding single-byte code pages such as Windows-1251.

Spark 4 decodes only a fixed set of charsets (no Windows code pages without a legacy
switch). Every single-byte code page agrees with ISO-8859-1 on bytes 0x00-0x7F, so the
bytes are decoded as ISO-8859-1 and the upper half is then mapped character by character
with ``translate``. The mapping is derived from Python's codec tables, not written out;
bytes the code page leaves undefined become U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = bytes(range(0x80, 0x100))


def upper_half(codepage: str) -> tuple[str, str]:
    """(ISO-8859-1 characters, code-page characters) for bytes 0x80-0xFF."""
    return _UPPER.decode("latin-1"), _UPPER.decode(codepage, errors="replace")


def decode_bytes(raw: Column, codepage: str = "cp1251") -> Column:
    """Decode a BINARY column written in a single-byte code page to text."""
    source, target = upper_half(codepage)
    return F.translate(F.decode(raw, "ISO-8859-1"), source, target)


def recode_text(text: Column, codepage: str = "cp1251") -> Column:
    """Fix text that was read as ISO-8859-1 but is really in ``codepage``."""
    source, target = upper_half(codepage)
    return F.translate(text, source, target)


def encode_text(text: Column, codepage: str = "cp1251") -> Column:
    """Inverse of :func:`recode_text`: map code-page characters to their ISO-8859-1 stand-ins."""
    source, target = upper_half(codepage)
    return F.translate(text, target, source)
