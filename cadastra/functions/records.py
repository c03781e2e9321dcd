"""Decoding and encoding of fixed-length mainframe fields held in a ``binary`` column.

All of them are native Spark expressions (no Python UDF), so they run inside
whole-stage code generation and only touch the bytes of the field they read.

* text (``$CHARw.``): bytes decoded through a code page, blanks kept;
* zoned numbers (``w.`` / ``w.d``): digit text, blanks stripped, implied
  decimals when no point is written, anything else NULL;
* packed decimals (``PDw.``): ``2w-1`` digit nibbles and a sign nibble
  (C, A, E, F positive; D, B negative); a bad digit or sign gives NULL.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EBCDIC_US = "cp037"


@lru_cache(maxsize=None)
def _code_page_table(code_page: str) -> tuple[str, str]:
    """(from, to) strings mapping every Latin-1 char of a byte to the code page's char.

    The table comes from Python's codec of the named code page. Byte 0 is left
    out: ``translate`` deletes characters mapped to NUL, and NUL maps to itself.
    """
    codecs.lookup(code_page)
    raw = bytes(range(1, 256))
    return raw.decode("latin-1"), raw.decode(code_page)


def field_bytes(rec: Column, pos: int, width: int) -> Column:
    """The ``width`` bytes starting at 1-based ``pos``."""
    return F.substring(rec, pos, width)


def text(raw: Column, code_page: str = EBCDIC_US) -> Column:
    """Bytes to text through a single-byte code page, every blank kept."""
    latin = F.decode(raw, "ISO-8859-1")
    if code_page.lower().replace("-", "") in ("latin1", "iso88591"):
        return latin
    src, dst = _code_page_table(code_page)
    return F.translate(latin, src, dst)


def is_blank(raw: Column, width: int, code_page: str = EBCDIC_US) -> Column:
    """True when every byte is the code page's blank (X'40' in EBCDIC)."""
    blank = " ".encode(code_page) * width
    return raw == F.lit(bytearray(blank))


def digits_only(t: Column) -> Column:
    """Non-empty text made of the digits 0-9 only (a plain character scan, no regex)."""
    return (F.length(t) > 0) & (F.translate(t, "0123456789", "") == "")


def zoned_text(t: Column, width: int, scale: int = 0, as_type: T.DataType | None = None) -> Column:
    """Decoded digit text of a ``w.``/``w.d`` field to a number (see :func:`zoned`)."""
    t = F.trim(t)
    if scale == 0:
        target = as_type or (T.LongType() if width <= 18 else T.DecimalType(min(width, 38), 0))
        whole = T.LongType() if width <= 18 else T.DecimalType(min(width, 38), 0)
        return F.when(digits_only(t), t.cast(whole).cast(target))
    dec = T.DecimalType(min(width + 1, 38), scale)
    no_point = F.translate(t, ".", "")
    with_point = digits_only(no_point) & (F.length(t) == F.length(no_point) + 1)
    implied = (t.cast(T.LongType()).cast(T.DecimalType(min(width, 38), 0)) / F.lit(10 ** scale)).cast(dec)
    v = F.when(digits_only(t), implied).when(with_point, t.try_cast(dec))
    return v.try_cast(as_type or T.DecimalType(min(width, 38), scale))


def zoned(raw: Column, width: int, scale: int = 0, code_page: str = EBCDIC_US,
          as_type: T.DataType | None = None) -> Column:
    """``w.``/``w.d`` digit text: strip blanks; digits (and one '.' when ``scale``) or NULL.

    Without a written point the value has ``scale`` implied decimals.
    """
    return zoned_text(text(raw, code_page), width, scale, as_type)


def packed_hex(h: Column, width: int, as_type: T.DataType | None = None) -> Column:
    """Hex text (``2w`` characters) of a packed field to ``decimal(2w-1, 0)`` (see :func:`packed`)."""
    n = 2 * width - 1
    digits = F.substring(h, 1, n)
    sign = F.substring(h, n + 1, 1)
    whole = T.LongType() if n <= 18 else T.DecimalType(n, 0)
    val = F.when(digits_only(digits), digits.cast(whole).cast(T.DecimalType(n, 0)))
    out = (F.when(sign.isin("C", "A", "E", "F"), val)
           .when(sign.isin("D", "B"), -val))
    return out.cast(as_type) if as_type is not None else out


def packed(raw: Column, width: int, as_type: T.DataType | None = None) -> Column:
    """``PDw.`` packed decimal to ``decimal(2w-1, 0)``; NULL on a bad digit or sign nibble."""
    return packed_hex(F.hex(raw), width, as_type)


def single_byte(rec: Column, code_page: str = EBCDIC_US) -> Column:
    """The whole record re-coded byte for byte into Latin-1 (binary of the same length).

    The code page maps onto the 256 Latin-1 characters, so every byte stays
    one byte and fields can still be cut by byte position afterwards.
    """
    return F.encode(text(rec, code_page), "ISO-8859-1")


def strict_date(s: Column, fmt: str = "MM/dd/yyyy") -> Column:
    """``MM/DD/YYYY`` text (blanks stripped) to a date; NULL when malformed or not a real day."""
    t = F.trim(s)
    return F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, fmt))


def text_bytes(t: Column, width: int, code_page: str = EBCDIC_US) -> Column:
    """Text to ``width`` bytes of a code page, blanks after it; NULL when it is too long or has other characters."""
    src, dst = _code_page_table(code_page)
    fits = (F.length(t) <= width) & (F.translate(t, dst + "\0", "") == "")
    return F.when(fits, F.encode(F.translate(F.rpad(t, width, " "), dst, src), "ISO-8859-1"))


def _digits(v: Column, scale: int = 0) -> Column:
    """Digits of a number's size, with ``scale`` implied decimals."""
    return F.abs(v * F.lit(10 ** scale) if scale else v).cast(T.DecimalType(38, 0)).cast("string")


def zoned_bytes(v: Column, width: int, scale: int = 0, code_page: str = EBCDIC_US) -> Column:
    """Number to ``width`` digits with leading zeros and implied decimals; NULL when negative or too large."""
    digits = _digits(v, scale)
    return F.when((v >= 0) & (F.length(digits) <= width), text_bytes(F.lpad(digits, width, "0"), width, code_page))


def packed_bytes(v: Column, width: int) -> Column:
    """Number to a packed decimal of ``width`` bytes, sign C or D; NULL when too large."""
    n = 2 * width - 1
    digits = _digits(v)
    return F.when(F.length(digits) <= n, F.unhex(F.concat(F.lpad(digits, n, "0"), F.when(v < 0, "D").otherwise("C"))))
