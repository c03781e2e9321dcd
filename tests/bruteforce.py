"""Plain-Python decoding of extract records, independent of Spark, for checking the jobs."""

from __future__ import annotations

import csv
import re
from decimal import Decimal
from importlib import resources

import pyarrow.parquet as pq


def layout(name: str) -> dict[str, tuple[int, int, str, int]]:
    """name -> (0-based offset, width, kind, scale)."""
    text = resources.files("cadastra.sources").joinpath("layouts", f"{name}.csv").read_text(encoding="utf-8")
    out, pos = {}, 0
    for r in csv.DictReader(text.splitlines()):
        f = r["format"]
        if f.startswith("$CHAR"):
            kind, w, s = "char", int(f[5:-1]), 0
        elif f.startswith("PD"):
            kind, w, s = "packed", int(f[2:-1]), 0
        else:
            a, _, b = f.partition(".")
            kind, w, s = "zoned", int(a), int(b or 0)
        out[r["name"]] = (pos, w, kind, s)
        pos += w
    return out


PARCEL = layout("parcel")
CONDO = layout("condo")


def raw(rec: bytes, lay, name: str) -> bytes:
    o, w, _, _ = lay[name]
    return rec[o:o + w]


def text(b: bytes) -> str:
    return b.decode("cp037")


def zoned(b: bytes, scale: int = 0):
    t = text(b).strip(" ")
    if scale == 0:
        return int(t) if re.fullmatch(r"[0-9]+", t) else None
    if re.fullmatch(r"[0-9]+", t):
        return Decimal(int(t)).scaleb(-scale)
    if re.fullmatch(r"[0-9]*\.[0-9]*", t) and re.search("[0-9]", t):
        return Decimal(t)
    return None


def packed(b: bytes):
    h = b.hex().upper()
    digits, sign = h[:-1], h[-1]
    if not digits.isdigit():
        return None
    if sign in "ACEF":
        return int(digits)
    if sign in "BD":
        return -int(digits)
    return None


def field(rec: bytes, lay, name: str):
    o, w, kind, s = lay[name]
    b = rec[o:o + w]
    if kind == "char":
        return text(b)
    if kind == "packed":
        return packed(b)
    return zoned(b, s)


def blank(rec: bytes, lay, name: str) -> bool:
    return set(raw(rec, lay, name)) == {0x40}


def rows(base_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{table}.parquet").to_pylist()
