"""Extract-record jobs checked against a plain-Python decoder on the whole tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from cadastra import queries as Q

from . import bruteforce as B
from .compare import canon_rows
from .conftest import data_root


def _folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


FOLDERS = pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)


def check(df, expected, columns=None):
    if columns:
        assert df.columns == columns
    got = canon_rows(df.collect())
    want = canon_rows(expected)
    assert got == want, (len(got), len(want), [r for r in got if r not in set(want)][:3],
                         [r for r in want if r not in set(got)][:3])


def pid_of(rec, lay=B.PARCEL):
    return B.field(rec, lay, "PID")


@FOLDERS
def test_parcel_value_fields(spark, folder):
    exp = []
    for r in B.rows(folder, "parcel_records"):
        rec = r["rec"]
        def f(n, rec=rec):
            return B.field(rec, B.PARCEL, n)
        exp.append((r["rec_id"], f("PID"), f("BORO"), f("BLOCK"), f("LOT"), f("BC"), f("TC"), f("FMV"),
                    f("FMVB"), f("SPCFEATVAL"), f("OUTBLDGVAL"), f("FMVL")))
    check(Q.parcel_value_fields(spark, folder), exp,
          ["rec_id", "pid", "boro", "block", "lot", "bc", "tc", "fmv", "fmvb", "spcfeatval", "outbldgval", "fmvl"])


@FOLDERS
def test_condo_value_fields(spark, folder):
    exp = []
    for r in B.rows(folder, "condo_records"):
        rec = r["rec"]
        def f(n, rec=rec):
            return B.field(rec, B.CONDO, n)
        exp.append((r["rec_id"], f("PID"), f("BORO"), f("CONDNO"), f("BILLBLOCK"), f("BILLLOT"), f("BC"), f("TC"),
                    f("TOTLOT"), f("MIBLOCK"), f("MXBLOCK"), f("MILOT"), f("MXLOT"), f("FMV"), f("FMVB"), f("FMVL")))
    check(Q.condo_value_fields(spark, folder), exp)


def _status(rec, lay, length):
    if len(rec) != length:
        return "bad_length"
    if B.field(rec, lay, "PID") is None:
        return "bad_pid"
    for n, (_, _, kind, _) in lay.items():
        if kind == "packed" and B.field(rec, lay, n) is None and not B.blank(rec, lay, n):
            return "bad_packed"
    return "ok"


@FOLDERS
def test_extract_load_with_quarantine(spark, folder):
    exp = [(r["rec_id"], r["file_name"], _status(r["rec"], B.PARCEL, 2491)) for r in B.rows(folder, "parcel_records")]
    check(Q.extract_load_with_quarantine(spark, folder), exp, ["rec_id", "file_name", "status"])


@FOLDERS
def test_condo_load_with_quarantine(spark, folder):
    exp = [(r["rec_id"], r["file_name"], _status(r["rec"], B.CONDO, 2205)) for r in B.rows(folder, "condo_records")]
    check(Q.condo_load_with_quarantine(spark, folder), exp, ["rec_id", "file_name", "status"])


@FOLDERS
def test_packed_field_profile(spark, folder):
    recs = [r["rec"] for r in B.rows(folder, "parcel_records")]
    exp = []
    for n, (_, _, kind, _) in B.PARCEL.items():
        if kind != "packed":
            continue
        vals = [B.field(rec, B.PARCEL, n) for rec in recs]
        blank = sum(1 for rec, v in zip(recs, vals) if v is None and B.blank(rec, B.PARCEL, n))
        valid = [v for v in vals if v is not None]
        exp.append((n, len(valid), sum(v < 0 for v in valid), sum(v == 0 for v in valid), blank,
                    len(recs) - len(valid) - blank))
    assert len(exp) == 104
    check(Q.packed_field_profile(spark, folder), exp, ["field", "valid", "negative", "zero", "blank", "invalid"])


@FOLDERS
@pytest.mark.parametrize("table, query, layout", [
    ("parcel_records", Q.zoned_field_profile, B.PARCEL),
    ("condo_records", Q.condo_zoned_field_profile, B.CONDO),
], ids=["parcel", "condo"])
def test_zoned_field_profile(spark, folder, table, query, layout):
    recs = [r["rec"] for r in B.rows(folder, table)]
    exp = []
    for n, (_, _, kind, _) in layout.items():
        if kind != "zoned":
            continue
        vals = [B.field(rec, layout, n) for rec in recs]
        blank = sum(1 for rec in recs if B.text(B.raw(rec, layout, n)).strip(" ") == "")
        valid = [v for v in vals if v is not None]
        exp.append((n, len(valid), sum(v == 0 for v in valid), blank, len(recs) - len(valid) - blank))
    assert len(exp) >= 100
    check(query(spark, folder), exp, ["field", "numeric", "zero", "blank", "invalid"])


@FOLDERS
def test_condo_packed_field_profile(spark, folder):
    recs = [r["rec"] for r in B.rows(folder, "condo_records")]
    exp = []
    for n, (_, _, kind, _) in B.CONDO.items():
        if kind != "packed":
            continue
        vals = [B.field(rec, B.CONDO, n) for rec in recs]
        blank = sum(1 for rec, v in zip(recs, vals) if v is None and B.blank(rec, B.CONDO, n))
        valid = [v for v in vals if v is not None]
        exp.append((n, len(valid), sum(v < 0 for v in valid), sum(v == 0 for v in valid), blank,
                    len(recs) - len(valid) - blank))
    assert len(exp) > 0
    check(Q.condo_packed_field_profile(spark, folder), exp,
          ["field", "valid", "negative", "zero", "blank", "invalid"])


@FOLDERS
def test_resent_record_check(spark, folder):
    g = defaultdict(list)
    for r in B.rows(folder, "parcel_records"):
        p = pid_of(r["rec"])
        if p is not None:
            g[p].append(r)
    exp = [(p, len(v), len({x["rec"] for x in v}), min(x["rec_id"] for x in v),
            ", ".join(sorted({x["file_name"] for x in v}))) for p, v in g.items() if len(v) > 1]
    check(Q.resent_record_check(spark, folder), exp, ["pid", "records", "contents", "first_rec_id", "files"])


def _strict_date(t):
    import re
    s = t.strip(" ")
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{4})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


@FOLDERS
def test_extract_text_dates(spark, folder):
    exp = []
    for r in B.rows(folder, "parcel_records"):
        row = [r["rec_id"]]
        for n in ("POSTDATE", "VALDATE", "MAINTDT"):
            t = B.field(r["rec"], B.PARCEL, n)
            row += [t, _strict_date(t)]
        exp.append(tuple(row))
    check(Q.extract_text_dates(spark, folder), exp)


def _population(folder):
    out = []
    for file, table, lay in (("parcel", "parcel_records", B.PARCEL), ("condo", "condo_records", B.CONDO)):
        for r in B.rows(folder, table):
            bc = B.field(r["rec"], lay, "BC").strip(" ")
            tc = B.field(r["rec"], lay, "TC").strip(" ")
            bad = tc == "3" or (file == "parcel" and bc == "R0")
            if bad:
                out.append((file, r["rec_id"], pid_of(r["rec"], lay), bc, tc, "tax_class_3" if tc == "3" else "bc_R0"))
    return out


@FOLDERS
def test_file_population_check(spark, folder):
    check(Q.file_population_check(spark, folder), _population(folder), ["file", "rec_id", "pid", "bc", "tc", "rule"])


def _fmv(rec):
    def f(n, rec=rec):
        return B.field(rec, B.PARCEL, n)
    fmv = f("FMV")
    ps = [f(n) for n in ("FMVB", "SPCFEATVAL", "OUTBLDGVAL", "FMVL")]
    parts = None if any(p is None for p in ps) else sum(ps)
    diff = None if fmv is None or parts is None else fmv - parts
    return fmv, parts, diff, None if diff is None else diff == 0


@FOLDERS
def test_fmv_identity_check(spark, folder):
    exp = [(r["rec_id"], pid_of(r["rec"]), *_fmv(r["rec"])) for r in B.rows(folder, "parcel_records")]
    check(Q.fmv_identity_check(spark, folder), exp, ["rec_id", "pid", "fmv", "parts", "diff", "ok"])


def _txbl(rec, snap):
    def f(n):
        return B.field(rec, B.PARCEL, snap + n)
    avt, ext, txbl = f("AVT"), f("EXT"), f("TXBL")
    billable = None if avt is None or ext is None else avt - ext
    ok = None if txbl is None or billable is None else txbl == billable
    return avt, ext, txbl, billable, ok, f("TXBLFLG")


@FOLDERS
def test_taxable_value_check(spark, folder):
    exp = [(r["rec_id"], s, *_txbl(r["rec"], s)) for r in B.rows(folder, "parcel_records")
           for s in ("OLDT", "OLDF", "NEWT", "NEWF")]
    check(Q.taxable_value_check(spark, folder), exp)


def _units(rec):
    def f(n, rec=rec):
        return B.field(rec, B.PARCEL, n)
    total = f("TOTREGUNIT")
    ps = [f(n) for n in ("STABAPTS", "CONTAPTS", "EXMPAPTS", "OTHRAPTS", "VACTAPTS")]
    parts = None if any(p is None for p in ps) else sum(ps)
    return total, parts, None if total is None or parts is None else total == parts


@FOLDERS
def test_regulated_units_check(spark, folder):
    exp = [(r["rec_id"], pid_of(r["rec"]), *_units(r["rec"])) for r in B.rows(folder, "parcel_records")]
    check(Q.regulated_units_check(spark, folder), exp, ["rec_id", "pid", "total", "parts", "ok"])


@FOLDERS
def test_extract_violation_summary(spark, folder):
    recs = B.rows(folder, "parcel_records")
    n = len(recs)
    oks = {"fmv_identity": [_fmv(r["rec"])[3] for r in recs],
           "regulated_units": [_units(r["rec"])[2] for r in recs]}
    for s in ("OLDT", "OLDF", "NEWT", "NEWF"):
        oks[f"txbl_{s}"] = [_txbl(r["rec"], s)[4] for r in recs]
    exp = [(k, sum(v is False for v in vs), sum(v is None for v in vs), n) for k, vs in oks.items()]
    pop = sum(1 for p in _population(folder) if p[0] == "parcel")
    exp.append(("population", pop, 0, n))
    check(Q.extract_violation_summary(spark, folder), exp, ["rule", "broken", "unknown", "records"])


CODES = {"CRA": "COMRESSQFT", "OFF": "OFFSQFT", "RET": "RETSQFT", "GAR": "GARSQFT", "STO": "STOSQFT",
         "FAC": "FACSQFT", "OTH": "OTHSQFT", "FBM": "BSMSFLA", "1ST": "F1SFLA", "2ND": "F2SFLA",
         "UPF": "UPPSFLA", "PAF": "ATTSFLA", "UFA": "UNFAREA", "HTL": "HTLSF", "FDN": "FDNSF",
         "LOF": "LOFTSF", "NRS": "NONRESSF", "SBD": "SGNBDSF", "UCA": "UCASF", "WHS": "WAREHSESF",
         "CLT": "CELLTWRSF"}


def _norm(s):
    return None if s is None else s.strip(" ").upper()


def _distinct_lines(folder):
    return {(r["pid"], _norm(r["sub_code"]), r["gross_area"], r["unit_type"], r["units"])
            for r in B.rows(folder, "parcel_subareas")}


@FOLDERS
def test_subarea_extract_reconcile(spark, folder):
    area = defaultdict(int)
    for pid, code, ga, _, _ in _distinct_lines(folder):
        if ga is not None:
            area[(pid, code)] += ga
    exp = []
    for r in B.rows(folder, "parcel_records"):
        pid = pid_of(r["rec"])
        for code, fld in CODES.items():
            stated = B.field(r["rec"], B.PARCEL, fld)
            computed = area.get((pid, code), 0)
            if stated is None or stated != computed:
                exp.append((r["rec_id"], pid, code, stated, computed))
    check(Q.subarea_extract_reconcile(spark, folder), exp, ["rec_id", "pid", "code", "stated", "computed"])


@FOLDERS
def test_garage_extract_reconcile(spark, folder):
    spec = {"GARSF1": ("FGR", "A"), "GARSF2": ("FGR", "BI"), "GARSF3": ("FGR", "B"),
            "GARSF4": ("FCG", "A"), "GARSF5": ("FGR", "M")}
    tot = defaultdict(int)
    for r in B.rows(folder, "parcel_outbuildings"):
        for fld, (c, t) in spec.items():
            if _norm(r["ob_code"]) == c and _norm(r["ob_type"]) == t:
                tot[(r["pid"], fld)] += r["units"] or 0
    exp = []
    for r in B.rows(folder, "parcel_records"):
        pid = pid_of(r["rec"])
        for fld in spec:
            stated = B.field(r["rec"], B.PARCEL, fld)
            computed = tot.get((pid, fld), 0)
            if stated is None or stated != computed:
                exp.append((r["rec_id"], pid, fld, stated, computed))
    check(Q.garage_extract_reconcile(spark, folder), exp)


@FOLDERS
def test_land_line_extract_reconcile(spark, folder):
    lines = defaultdict(list)
    for r in B.rows(folder, "parcel_land_lines"):
        lines[(r["pid"], r["line_no"])].append((_norm(r["lot_type"]), r["land_size"], r["unit_price"]))
    exp_keys = set()
    for r in B.rows(folder, "parcel_records"):
        pid = pid_of(r["rec"])
        for k in (1, 2, 3):
            t = B.field(r["rec"], B.PARCEL, f"LTYP{k}").strip(" ") or None
            stated = (t, B.field(r["rec"], B.PARCEL, f"LSIZE{k}"), B.field(r["rec"], B.PARCEL, f"LPRICE{k}"))
            cands = lines.get((pid, k), [])
            if cands:
                ok = any(c == stated for c in cands)
            else:
                ok = stated == (None, None, None)
            if not ok:
                exp_keys.add((r["rec_id"], k))
    got = Q.land_line_extract_reconcile(spark, folder).collect()
    assert sorted((g["rec_id"], g["slot"]) for g in got) == sorted(exp_keys)


@FOLDERS
def test_hotel_extract_reconcile(spark, folder):
    keys, rooms = {}, {}
    for pid, code, _, ut, units in _distinct_lines(folder):
        if code == "HTL" and units is not None:
            if _norm(ut) == "K":
                keys[pid] = max(keys.get(pid, units), units)
            if _norm(ut) == "R":
                rooms[pid] = max(rooms.get(pid, units), units)
    exp = []
    for r in B.rows(folder, "parcel_records"):
        pid = pid_of(r["rec"])
        sk, sr = B.field(r["rec"], B.PARCEL, "HTLKEY"), B.field(r["rec"], B.PARCEL, "HTLROOM")
        k, m = keys.get(pid, 0), rooms.get(pid, 0)
        if sk is None or sr is None or sk != k or sr != m:
            exp.append((r["rec_id"], pid, sk, k, sr, m))
    check(Q.hotel_extract_reconcile(spark, folder), exp)


@FOLDERS
def test_subarea_orphans(spark, folder):
    ids = {pid_of(r["rec"]) for r in B.rows(folder, "parcel_records")} - {None}
    exp = []
    for src, table in (("subareas", "parcel_subareas"), ("outbuildings", "parcel_outbuildings"),
                       ("land_lines", "parcel_land_lines")):
        c = defaultdict(int)
        for r in B.rows(folder, table):
            c[r["pid"]] += 1
        exp += [(src, p, n) for p, n in c.items() if p not in ids]
    check(Q.subarea_orphans(spark, folder), exp, ["source", "pid", "lines"])


@FOLDERS
def test_parcel_area_by_boro(spark, folder):
    boro = {}
    for r in B.rows(folder, "parcel_records"):
        p = pid_of(r["rec"])
        if p is not None:
            b = B.field(r["rec"], B.PARCEL, "BORO")
            boro[p] = min(boro.get(p, b), b)
    groups = defaultdict(lambda: [0, set(), False])
    for pid, code, ga, _, _ in _distinct_lines(folder):
        if code not in CODES:
            continue
        g = groups[(boro.get(pid), code)]
        g[0] += ga or 0
        g[1].add(pid)
    exp = [(b, c, g[0], len(g[1])) for (b, c), g in groups.items()]
    check(Q.parcel_area_by_boro(spark, folder), exp, ["boro", "code", "area", "parcels"])


@FOLDERS
def test_condo_lot_reconcile(spark, folder):
    lots = defaultdict(list)
    for r in B.rows(folder, "condo_lots"):
        lots[r["condo_pid"]].append(r)
    summ = {}
    for p, v in lots.items():
        bl = [x["block"] for x in v]
        lt = [x["lot"] for x in v if x["lot"] is not None]
        summ[p] = (len({(x["block"], x["lot"]) for x in v if x["lot"] is not None}), min(bl), max(bl),
                   min(lt) if lt else None, max(lt) if lt else None)
    exp = []
    for r in B.rows(folder, "condo_records"):
        def f(n, rec=r["rec"]):
            return B.field(rec, B.CONDO, n)
        pid = f("PID")
        stated = (f("TOTLOT"), f("MIBLOCK"), f("MXBLOCK"), f("MILOT"), f("MXLOT"))
        comp = summ.get(pid, (None,) * 5)
        match = all(a is not None and b is not None and a == b for a, b in zip(stated, comp))
        exp.append((r["rec_id"], pid, *[x for pair in zip(stated, comp) for x in pair], match))
    check(Q.condo_lot_reconcile(spark, folder), exp)


def test_full_decode_matches_python(spark, sf0001):
    df = Q.parcel_extract_decode(spark, sf0001)
    assert len(df.columns) == 2 + 372
    got = {r["rec_id"]: r for r in df.collect()}
    for r in B.rows(sf0001, "parcel_records"):
        g = got[r["rec_id"]]
        for n in B.PARCEL:
            want = B.field(r["rec"], B.PARCEL, n)
            assert (g[n] is None and want is None) or g[n] == want, (r["rec_id"], n, g[n], want)


@pytest.mark.parametrize("table, query, layout, fields", [
    ("parcel_records", Q.parcel_extract_decode, B.PARCEL, 372),
    ("condo_records", Q.condo_extract_decode, B.CONDO, 327),
], ids=["parcel", "condo"])
def test_full_decode_on_odd_rows(spark, table, query, layout, fields):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    df = query(spark, folder)
    assert len(df.columns) == 2 + fields
    got = {r["rec_id"]: r for r in df.collect()}
    rows = B.rows(folder, table)
    assert len(got) == len({r["rec_id"] for r in rows})
    for r in rows:
        g = got[r["rec_id"]]
        assert g["file_name"] == r["file_name"]
        for n in layout:
            want = B.field(r["rec"], layout, n)
            assert (g[n] is None and want is None) or g[n] == want, (r["rec_id"], n, g[n], want)


@FOLDERS
def test_condo_fmv_identity_check(spark, folder):
    import re
    exp = []
    for r in B.rows(folder, "condo_records"):
        def f(n, rec=r["rec"]):
            return B.field(rec, B.CONDO, n)
        m = re.search(r"\.D([0-9]{6})", r["file_name"])
        fd = dt.datetime.strptime(m.group(1), "%y%m%d").date() if m else None
        early = fd is not None and fd < dt.date(2012, 1, 18)
        names = ["FMVB", "FMVL"] if early else ["FMVB", "SPFEATVAL", "OUTBLGVAL", "FMVL"]
        ps = [f(n) for n in names]
        parts = None if any(p is None for p in ps) else sum(ps)
        fmv = f("FMV")
        diff = None if fmv is None or parts is None else fmv - parts
        exp.append((r["rec_id"], f("PID"), fd, "early" if early else "full", fmv, parts, diff,
                    None if diff is None else diff == 0))
    check(Q.condo_fmv_identity_check(spark, folder), exp)


@FOLDERS
def test_condo_taxable_value_check(spark, folder):
    exp = []
    for r in B.rows(folder, "condo_records"):
        for s in ("OT", "OF", "T", "F"):
            def f(n, rec=r["rec"], s=s):
                return B.field(rec, B.CONDO, s + n)
            avt, ext, txbl = f("AVT"), f("EXT"), f("TXBL")
            bill = None if avt is None or ext is None else avt - ext
            exp.append((r["rec_id"], B.field(r["rec"], B.CONDO, "PID"), s, avt, ext, txbl, bill,
                        None if txbl is None or bill is None else txbl == bill))
    check(Q.condo_taxable_value_check(spark, folder), exp)


@FOLDERS
def test_taxable_basis_by_flag(spark, folder):
    exp = []
    for r in B.rows(folder, "parcel_records"):
        for s in ("OLDT", "OLDF", "NEWT", "NEWF"):
            def f(n, rec=r["rec"], s=s):
                return B.field(rec, B.PARCEL, s + n)
            flag = f("TXBLFLG").strip(" ")
            trans = None if f("AVT") is None or f("EXT") is None else f("AVT") - f("EXT")
            act = None if f("AAVT") is None or f("AEXT") is None else f("AAVT") - f("AEXT")
            basis, kind = {"T": (trans, "transitional"), "A": (act, "actual")}.get(flag, (None, None))
            txbl = f("TXBL")
            exp.append((r["rec_id"], pid_of(r["rec"]), s, flag, trans, act, kind, basis, txbl,
                        None if txbl is None or basis is None else txbl == basis))
    check(Q.taxable_basis_by_flag(spark, folder), exp)


@FOLDERS
def test_condo_change_rollup(spark, folder):
    stages = {"tentative": "", "change_by_notice": "I", "final": "F", "remission": "R"}
    acc = {}
    for r in B.rows(folder, "condo_records"):
        def f(n, rec=r["rec"]):
            return B.field(rec, B.CONDO, n)
        for stage, x in stages.items():
            key = (f("BORO"), f("CONDNO"), stage)
            a = acc.setdefault(key, {"records": 0, "sums": {}, "cnt": [0, 0, 0]})
            a["records"] += 1
            vals = {"eq_land": f(f"AV{x}EQLL"), "eq_total": f(f"AV{x}EQLT"), "dec_land": f(f"AV{x}DECL"),
                    "inc_land": f(f"AV{x}INCL"), "dec_total": f(f"AV{x}DECT"), "inc_total": f(f"AV{x}INCT")}
            for k, v in vals.items():
                if v is not None:
                    a["sums"][k] = a["sums"].get(k, 0) + v
                else:
                    a["sums"].setdefault(k, None)
            for i, k in enumerate(("eq_total", "dec_total", "inc_total")):
                a["cnt"][i] += int((vals[k] or 0) != 0)
    got = {(r.boro, r.condno, r.stage): r for r in Q.condo_change_rollup(spark, folder).collect()}
    assert set(got) == set(acc)
    for key, a in acc.items():
        g = got[key]
        assert g.records == a["records"]
        for k, v in a["sums"].items():
            assert g[k] == v, (key, k)
        assert (g.cnt_eq, g.cnt_dec, g.cnt_inc) == tuple(a["cnt"])
        it, dt_ = a["sums"]["inc_total"], a["sums"]["dec_total"]
        assert g.net_phys == (None if it is None or dt_ is None else it - dt_)


@FOLDERS
def test_class_dependent_source(spark, folder):
    from cadastra.plans.records import CLASS_DEPENDENT_FIELDS
    out = {r.rec_id: r for r in Q.class_dependent_source(spark, folder).collect()}
    for r in B.rows(folder, "parcel_records"):
        bc = B.field(r["rec"], B.PARCEL, "BC").strip(" ")
        module = None if bc == "" else ("CDU" if bc.startswith("R") else
                                        "RES" if bc.startswith(("A", "B", "C0")) else "COM")
        g = out[r["rec_id"]]
        assert g.module == module, (bc, g.module)
        for n, by in CLASS_DEPENDENT_FIELDS.items():
            src = by.get(module) if module else None
            assert g[f"{n.lower()}_from"] == src
            assert g[n.lower()] == (B.field(r["rec"], B.PARCEL, n) if src else None)


@FOLDERS
def test_condo_extract_violation_summary(spark, folder):
    import re
    recs = B.rows(folder, "condo_records")
    oks = defaultdict(list)
    for r in recs:
        def f(n, rec=r["rec"]):
            return B.field(rec, B.CONDO, n)
        m = re.search(r"\.D([0-9]{6})", r["file_name"])
        early = m is not None and dt.datetime.strptime(m.group(1), "%y%m%d").date() < dt.date(2012, 1, 18)
        ps = [f(n) for n in (["FMVB", "FMVL"] if early else ["FMVB", "SPFEATVAL", "OUTBLGVAL", "FMVL"])]
        fmv = f("FMV")
        oks["fmv_identity"].append(None if fmv is None or None in ps else fmv == sum(ps))
        for s in ("OT", "OF", "T", "F"):
            avt, ext, txbl = f(s + "AVT"), f(s + "EXT"), f(s + "TXBL")
            oks[f"txbl_{s}"].append(None if None in (avt, ext, txbl) else txbl == avt - ext)
        tc = f("TC")
        oks["population"].append(tc is None or tc.strip(" ") != "3")
    n = len(recs)
    exp = [(k, sum(v is False for v in vs), sum(v is None for v in vs), n) for k, vs in oks.items()]
    check(Q.condo_extract_violation_summary(spark, folder), exp, ["rule", "broken", "unknown", "records"])
