"""Fixed-length record layouts of the assessment extracts.

A layout is the ordered list of fields of a record, transcribed from the
mainframe ``INPUT`` statements into ``layouts/<name>.csv`` (name, SAS
format). Fields are contiguous, so each position is the running sum of
the widths before it. Formats:

* ``$CHARw.`` - text of w bytes, blanks kept;
* ``w.`` / ``w.d`` - zoned digit text, d implied decimals;
* ``PDw.`` - packed decimal of w bytes (2w-1 digits).
"""

from __future__ import annotations

import csv
import io
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import records as R

# record lengths stated by the layouts (condo LRECL = 2205; non-condo ends at 2485 + 7)
RECORD_LENGTH = {"parcel": 2491, "condo": 2205}


@dataclass(frozen=True)
class Field:
    name: str
    fmt: str
    kind: str          # char | zoned | packed
    pos: int           # 1-based
    width: int
    scale: int

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "char":
            return T.StringType()
        if self.kind == "packed":
            return T.DecimalType(2 * self.width - 1, 0)
        if self.scale:
            return T.DecimalType(self.width, self.scale)
        return T.LongType() if self.width <= 18 else T.DecimalType(self.width, 0)


def parse_format(fmt: str) -> tuple[str, int, int]:
    """SAS informat to (kind, width in bytes, scale)."""
    if fmt.startswith("$CHAR"):
        return "char", int(fmt[5:-1]), 0
    if fmt.startswith("PD"):
        return "packed", int(fmt[2:-1]), 0
    w, _, d = fmt.partition(".")
    return "zoned", int(w), int(d) if d else 0


def decode_field(rec: Column, f: Field, as_type: T.DataType | str | None = None, code_page: str = R.EBCDIC_US) -> Column:
    """Typed value of one field, decoded from its bytes only."""
    raw = R.field_bytes(rec, f.pos, f.width)
    if f.kind == "char":
        v = R.text(raw, code_page)
        return v.cast(as_type) if as_type is not None else v
    if f.kind == "packed":
        return R.packed(raw, f.width, as_type)
    return R.zoned(raw, f.width, f.scale, code_page, as_type or f.spark_type)


def encode_field(value: Column, f: Field, code_page: str = R.EBCDIC_US) -> Column:
    """Bytes of one field from its typed value: blanks for a missing one, NULL for one that doesn't fit."""
    if f.kind == "char":
        own = R.text_bytes(value, f.width, code_page)
    elif f.kind == "packed":
        own = R.packed_bytes(value, f.width)
    else:
        own = R.zoned_bytes(value, f.width, f.scale, code_page)
    return F.when(value.isNull(), F.lit(bytearray(" ".encode(code_page) * f.width))).otherwise(own)


class Layout:
    """Ordered fields of one record type with decode expressions per field."""

    def __init__(self, name: str, fields: list[Field]):
        self.name = name
        self.fields = fields
        self.by_name = {f.name: f for f in fields}
        self.length = fields[-1].pos + fields[-1].width - 1 if fields else 0

    @classmethod
    def from_rows(cls, name: str, rows: list[tuple[str, str]]) -> "Layout":
        pos = 1
        out = []
        for fname, fmt in rows:
            kind, width, scale = parse_format(fmt)
            out.append(Field(fname, fmt, kind, pos, width, scale))
            pos += width
        return cls(name, out)

    def __getitem__(self, name: str) -> Field:
        return self.by_name[name]

    def __contains__(self, name: str) -> bool:
        return name in self.by_name

    def of_kind(self, kind: str) -> list[Field]:
        return [f for f in self.fields if f.kind == kind]

    def raw(self, rec: Column, name: str) -> Column:
        f = self[name]
        return R.field_bytes(rec, f.pos, f.width)

    def decode(self, rec: Column, name: str, as_type: T.DataType | None = None,
               code_page: str = R.EBCDIC_US) -> Column:
        """Typed value of one field, decoded from its bytes only."""
        return decode_field(rec, self[name], as_type, code_page)

    def decode_prepared(self, latin: Column, rec: Column, name: str, as_type: T.DataType | None = None) -> Column:
        """Typed value of one field, with text fields cut from the record re-coded once.

        ``latin`` is :meth:`prepare` of the record (one byte per character, so
        slicing stays by byte position); packed fields are read from ``rec``.
        Decoding many fields this way translates each record once.
        """
        f = self[name]
        if f.kind == "packed":
            return R.packed(R.field_bytes(rec, f.pos, f.width), f.width, as_type)
        t = F.decode(R.field_bytes(latin, f.pos, f.width), "ISO-8859-1")
        if f.kind == "char":
            return t.cast(as_type) if as_type is not None else t
        return R.zoned_text(t, f.width, f.scale, as_type or f.spark_type)

    def field_sql(self, name: str, latin: str = "_lat", rec: str = "rec") -> str:
        """The same decoding as :meth:`decode_prepared`, as one SQL expression.

        Used for wide projections: one parser call per field instead of many
        column-building calls, with identical results.
        """
        f = self[name]
        if f.kind == "packed":
            n = 2 * f.width - 1
            h = f"hex(substr({rec}, {f.pos}, {f.width}))"
            d = f"substr({h}, 1, {n})"
            whole = "BIGINT" if n <= 18 else f"DECIMAL({n},0)"
            ok = f"(length({d}) > 0 AND translate({d}, '0123456789', '') = '')"
            v = f"CAST(CAST({d} AS {whole}) AS DECIMAL({n},0))"
            sign = f"substr({h}, {n + 1}, 1)"
            return (f"CASE WHEN {ok} AND {sign} IN ('C','A','E','F') THEN {v} "
                    f"WHEN {ok} AND {sign} IN ('D','B') THEN -{v} END")
        t = f"decode(substr({latin}, {f.pos}, {f.width}), 'ISO-8859-1')"
        if f.kind == "char":
            return t
        t = f"trim({t})"
        digits = f"(length({t}) > 0 AND translate({t}, '0123456789', '') = '')"
        if f.scale == 0:
            whole = "BIGINT" if f.width <= 18 else f"DECIMAL({f.width},0)"
            target = f.spark_type.simpleString()
            return f"CASE WHEN {digits} THEN CAST(CAST({t} AS {whole}) AS {target}) END"
        nop = f"translate({t}, '.', '')"
        point = f"(length({nop}) > 0 AND translate({nop}, '0123456789', '') = '' AND length({t}) = length({nop}) + 1)"
        w, d = f.width, f.scale
        implied = f"CAST(CAST(CAST({t} AS BIGINT) AS DECIMAL({w},0)) / {10 ** d} AS DECIMAL({w + 1},{d}))"
        written = f"TRY_CAST({t} AS DECIMAL({w + 1},{d}))"
        return f"TRY_CAST(CASE WHEN {digits} THEN {implied} WHEN {point} THEN {written} END AS DECIMAL({w},{d}))"

    @staticmethod
    def prepare(rec: Column, code_page: str = R.EBCDIC_US) -> Column:
        """The record re-coded to Latin-1 bytes for :meth:`decode_prepared`."""
        return R.single_byte(rec, code_page)

    def packed_ok_pattern(self) -> str:
        """Regex over the record's hex text: every packed field is valid or all blank.

        Other fields are skipped by position, so one regex checks a whole record.
        """
        parts, gap = [], 0
        for f in self.fields:
            if f.kind != "packed":
                gap += 2 * f.width
                continue
            if gap:
                parts.append(f".{{{gap}}}")
                gap = 0
            parts.append(f"(?:[0-9]{{{2 * f.width - 1}}}[A-F]|(?:40){{{f.width}}})")
        return "^" + "".join(parts)

    def blank(self, rec: Column, name: str, code_page: str = R.EBCDIC_US) -> Column:
        f = self[name]
        return R.is_blank(R.field_bytes(rec, f.pos, f.width), f.width, code_page)


@lru_cache(maxsize=None)
def load_layout(name: str) -> Layout:
    """Packaged layout ``parcel`` (non-condo, 372 fields) or ``condo`` (327 fields)."""
    text = resources.files(__package__).joinpath("layouts", f"{name}.csv").read_text(encoding="utf-8")
    rows = [(r["name"], r["format"]) for r in csv.DictReader(io.StringIO(text))]
    return Layout.from_rows(name, rows)
