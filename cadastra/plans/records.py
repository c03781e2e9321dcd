"""Jobs over the raw extract records (one fixed-length ``rec`` per row).

Fields are decoded where they are used, each from its own bytes, so a job
that needs five fields never decodes the other 367. The value rules checked
here are the ones the layouts document: FMV = FMVB + SPCFEATVAL + OUTBLDGVAL
+ FMVL, billable value = assessed total - exempt total, regulated units =
the sum of the five unit counts, and each file's population.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.records import digits_only, strict_date
from ..sources.layout import RECORD_LENGTH, Layout, decode_field, encode_field, load_layout

PARCEL = load_layout("parcel")
CONDO = load_layout("condo")
SNAPSHOTS = ["OLDT", "OLDF", "NEWT", "NEWF"]  # old/new year, tentative/final roll
UNIT_PARTS = ["STABAPTS", "CONTAPTS", "EXMPAPTS", "OTHRAPTS", "VACTAPTS"]
FMV_PARTS = ["FMVB", "SPCFEATVAL", "OUTBLDGVAL", "FMVL"]


def rec() -> Column:
    """The raw record column."""
    return F.col("rec")


def decode_all(records: DataFrame, layout: Layout, fields: list[str] | None = None,
               keep: tuple[str, ...] = ("rec_id", "file_name")) -> DataFrame:
    """Typed columns for ``fields`` (all fields by default), named as in the layout.

    Each record is converted to text and to hex once; every field is then a
    substring of those, which keeps the generated code small for wide layouts.
    """
    names = fields or [f.name for f in layout.fields]
    pre = records.select(*keep, "rec", layout.prepare(rec()).alias("_lat"))
    return pre.selectExpr(*keep, *[f"{layout.field_sql(n)} AS `{n}`" for n in names])


def encode_all(values: DataFrame, layout: Layout, keep: tuple[str, ...] = ("rec_id", "file_name")) -> DataFrame:
    """Fixed-length records (``rec``) from typed columns named as in the layout, the inverse of :func:`decode_all`.

    A missing value becomes blanks. A record with a value that doesn't fit its field is NULL, never cut.
    """
    return values.select(*keep, F.concat(*[encode_field(F.col(f"`{f.name}`"), f) for f in layout.fields]).alias("rec"))


def field_round_trip(records: DataFrame, layout: Layout = PARCEL) -> DataFrame:
    """Per field: what becomes of its bytes when the records are decoded and written anew.

    ``same`` counts records whose bytes come out as they were; ``rewritten`` those with the
    same value in other bytes (blanks before digits, a written point, another sign nibble);
    ``lost`` those whose bytes hold no value of the field's format, or that end
    within or before it. Fields of one format share one expression, and the counts are
    partial in every task, so the field rows never cross the shuffle.
    """
    items = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(f.name).alias("field"), F.lit(f.fmt).alias("format"),
                               F.lit(f.width).alias("_w"), layout.raw(rec(), f.name).alias("rec"))
                      for i, f in enumerate(layout.fields)])
    shapes = {f.fmt: replace(f, pos=1) for f in layout.fields}.values()
    by_format = lambda of: F.coalesce(*[F.when(F.col("format") == f.fmt, of(f)) for f in shapes])
    keys = ["_i", "field", "format"]
    # value and bytes are columns of their own, so that no expression holds the decoders more than once
    decoded = records.select(F.inline(items)).select(
        *keys, "rec", F.when(F.length("rec") == F.col("_w"), by_format(lambda f: decode_field(rec(), f).cast("string"))).alias("value"),
        (F.length("rec") == F.col("_w")).alias("whole"))
    again = decoded.select(*keys, F.col("value").isNotNull().alias("known"), F.coalesce(
        F.col("whole") & (by_format(lambda f: encode_field(F.col("value").cast(f.spark_type), f)) == rec()), F.lit(False)).alias("same"))
    same, known = F.col("same"), F.col("known")
    return (again.groupBy(*keys).agg(F.count_if(same).alias("same"), F.count_if(~same & known).alias("rewritten"),
                                     F.count_if(~same & ~known).alias("lost"))
            .orderBy("_i").drop("_i"))


def parcel_ids(records: DataFrame) -> DataFrame:
    """Distinct non-null parcel ids of the non-condo extract."""
    return (records.select(PARCEL.decode(rec(), "PID", "bigint").alias("pid"))
            .filter(F.col("pid").isNotNull()).distinct())


def parcel_value_fields(records: DataFrame) -> DataFrame:
    d = PARCEL.decode
    return records.select(
        "rec_id", d(rec(), "PID", "bigint").alias("pid"), d(rec(), "BORO").alias("boro"),
        d(rec(), "BLOCK", "int").alias("block"), d(rec(), "LOT", "int").alias("lot"),
        d(rec(), "BC").alias("bc"), d(rec(), "TC").alias("tc"),
        d(rec(), "FMV", "decimal(11,0)").alias("fmv"),
        *[d(rec(), n).alias(n.lower()) for n in FMV_PARTS])


def condo_value_fields(records: DataFrame) -> DataFrame:
    d = CONDO.decode
    return records.select(
        "rec_id", d(rec(), "PID", "bigint").alias("pid"), d(rec(), "BORO").alias("boro"),
        d(rec(), "CONDNO", "int").alias("condno"), d(rec(), "BILLBLOCK", "int").alias("billblock"),
        d(rec(), "BILLLOT", "int").alias("billlot"), d(rec(), "BC").alias("bc"), d(rec(), "TC").alias("tc"),
        d(rec(), "TOTLOT", "bigint").alias("totlot"),
        *[d(rec(), n, "int").alias(n.lower()) for n in ("MIBLOCK", "MXBLOCK", "MILOT", "MXLOT")],
        d(rec(), "FMV", "decimal(11,0)").alias("fmv"), d(rec(), "FMVB").alias("fmvb"), d(rec(), "FMVL").alias("fmvl"))


def record_status(records: DataFrame, layout: Layout) -> Column:
    """'bad_length', 'bad_pid', 'bad_packed' (a packed field neither valid nor blank) or 'ok'."""
    bad_packed = ~F.hex(rec()).rlike(layout.packed_ok_pattern())
    return (F.when(F.length(rec()) != layout.length, "bad_length")
            .when(layout.decode(rec(), "PID").isNull(), "bad_pid")
            .when(bad_packed, "bad_packed").otherwise("ok"))


def with_status(records: DataFrame, layout: Layout) -> DataFrame:
    return records.withColumn("status", record_status(records, layout))


def quarantine_split(records: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(status per record, typed 'ok' records, quarantined records with status)."""
    s = with_status(records, layout)
    status = s.select("rec_id", "file_name", "status")
    ok = decode_all(s.filter(F.col("status") == "ok"), layout)
    bad = s.filter(F.col("status") != "ok").select("rec_id", "file_name", "status", "rec")
    return status, ok, bad


def packed_field_profile(records: DataFrame, layout: Layout = PARCEL) -> DataFrame:
    """Per packed field: valid, negative, zero, blank and invalid counts.

    Each record is cut into one (field, hex of its bytes) row per packed field and
    classified by one shared expression; the aggregation by field runs partially
    in every task, so the exploded rows never cross the shuffle. A field that lies
    beyond the end of a cut record, wholly or in part, is invalid.
    """
    items = F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(i).alias("_i"),
                               F.hex(layout.raw(rec(), f.name)).alias("x"), F.lit(2 * f.width).alias("n"))
                      for i, f in enumerate(layout.of_kind("packed"))])
    long = records.select(F.inline(items))
    x, n = F.col("x"), F.col("n")
    digits = F.substring(x, F.lit(1), n - 1)
    sign = F.substring(x, n, F.lit(1))
    valid = (F.length(x) == n) & digits_only(digits) & sign.isin("A", "B", "C", "D", "E", "F")
    zero = valid & (F.translate(digits, "0", "") == "")
    negative = valid & sign.isin("B", "D") & ~zero
    blank = x == F.repeat(F.lit("40"), (n / 2).cast("int"))
    g = long.groupBy("_i", "field").agg(
        F.count_if(valid).alias("valid"), F.count_if(negative).alias("negative"),
        F.count_if(zero).alias("zero"), F.count_if(blank).alias("blank"),
        F.count(F.lit(1)).alias("_n"))
    return g.orderBy("_i").select("field", "valid", "negative", "zero", "blank",
                                  (F.col("_n") - F.col("valid") - F.col("blank")).alias("invalid"))


def zoned_field_profile(records: DataFrame, layout: Layout = PARCEL) -> DataFrame:
    """Per digit-text (``w.``/``w.d``) field: numeric, zero, blank and invalid counts.

    ``blank`` is a field that is empty once spaces are stripped; ``invalid`` is
    non-blank text that is not a number of the field's format. Every field is
    decoded once per record in one wide projection, then each record yields one
    small (field, flags) row per field, counted with a partial aggregation.
    """
    fields = layout.of_kind("zoned")
    lat = records.select("rec", layout.prepare(rec()).alias("_lat"))
    exprs = []
    for i, f in enumerate(fields):
        t = f"trim(decode(substr(_lat, {f.pos}, {f.width}), 'ISO-8859-1'))"
        exprs += [f"{layout.field_sql(f.name)} AS `v{i}`", f"length({t}) = 0 AS `b{i}`"]
    decoded = lat.selectExpr(*exprs)
    items = F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(i).alias("_i"),
                               F.col(f"v{i}").isNotNull().alias("ok"),
                               F.coalesce(F.col(f"v{i}") == 0, F.lit(False)).alias("zero"),
                               F.col(f"b{i}").alias("blank"))
                      for i, f in enumerate(fields)])
    long = decoded.select(F.inline(items))
    g = long.groupBy("_i", "field").agg(
        F.count_if("ok").alias("numeric"), F.count_if("zero").alias("zero"),
        F.count_if("blank").alias("blank"), F.count(F.lit(1)).alias("_n"))
    return g.orderBy("_i").select("field", "numeric", "zero", "blank",
                                  (F.col("_n") - F.col("numeric") - F.col("blank")).alias("invalid"))


def resent_record_check(records: DataFrame) -> DataFrame:
    """Parcels sent in more than one record; ``contents`` = distinct record bytes (by SHA-256)."""
    r = records.select("rec_id", "file_name", PARCEL.decode(rec(), "PID", "bigint").alias("pid"),
                       F.sha2(rec(), 256).alias("_h"))
    g = r.filter(F.col("pid").isNotNull()).groupBy("pid").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("_h").alias("contents"),
        F.min("rec_id").alias("first_rec_id"),
        F.array_join(F.array_sort(F.collect_set("file_name")), ", ").alias("files"))
    return g.filter(F.col("records") > 1)


def extract_text_dates(records: DataFrame) -> DataFrame:
    cols = ["rec_id"]
    for n in ("POSTDATE", "VALDATE", "MAINTDT"):
        t = PARCEL.decode(rec(), n)
        cols += [t.alias(f"{n.lower()}_text"), strict_date(t).alias(n.lower())]
    return records.select(*cols)


def file_population_check(parcel_records: DataFrame, condo_records: DataFrame) -> DataFrame:
    """Records outside their file's population (tax class 3 anywhere; building class R0 in the non-condo file)."""
    def part(df: DataFrame, layout: Layout, file: str, r0_rule: bool) -> DataFrame:
        bc = F.trim(layout.decode(rec(), "BC"))
        tc = F.trim(layout.decode(rec(), "TC"))
        s = df.select(F.lit(file).alias("file"), "rec_id", layout.decode(rec(), "PID", "bigint").alias("pid"),
                      bc.alias("bc"), tc.alias("tc"))
        out_of = F.col("tc") == "3"
        if r0_rule:
            out_of = out_of | (F.col("bc") == "R0")
        return s.filter(out_of).withColumn("rule", F.when(F.col("tc") == "3", "tax_class_3").otherwise("bc_R0"))
    return part(parcel_records, PARCEL, "parcel", True).unionByName(part(condo_records, CONDO, "condo", False))


def fmv_identity_check(records: DataFrame) -> DataFrame:
    fmv = PARCEL.decode(rec(), "FMV", "decimal(11,0)")
    parts = reduce(lambda a, b: a + b, [PARCEL.decode(rec(), n) for n in FMV_PARTS]).cast("decimal(12,0)")
    s = records.select("rec_id", PARCEL.decode(rec(), "PID", "bigint").alias("pid"), fmv.alias("fmv"),
                       parts.alias("parts"))
    diff = (F.col("fmv") - F.col("parts")).cast("decimal(13,0)")
    return s.select("rec_id", "pid", "fmv", "parts", diff.alias("diff"), (diff == 0).alias("ok"))


def taxable_value_check(records: DataFrame) -> DataFrame:
    items = []
    for s in SNAPSHOTS:
        avt, ext, txbl = (PARCEL.decode(rec(), f"{s}{x}") for x in ("AVT", "EXT", "TXBL"))
        items.append(F.struct(F.lit(s).alias("snapshot"), avt.alias("avt"), ext.alias("ext"), txbl.alias("txbl"),
                              PARCEL.decode(rec(), f"{s}TXBLFLG").alias("txbl_flag")))
    long = records.select("rec_id", F.inline(F.array(*items)))
    billable = (F.col("avt") - F.col("ext")).cast("decimal(12,0)")
    return long.select("rec_id", "snapshot", "avt", "ext", "txbl", billable.alias("billable"),
                       (F.col("txbl") == billable).alias("ok"), "txbl_flag")


def regulated_units_check(records: DataFrame) -> DataFrame:
    total = PARCEL.decode(rec(), "TOTREGUNIT", "bigint")
    parts = reduce(lambda a, b: a + b, [PARCEL.decode(rec(), n, "bigint") for n in UNIT_PARTS])
    s = records.select("rec_id", PARCEL.decode(rec(), "PID", "bigint").alias("pid"), total.alias("total"),
                       parts.alias("parts"))
    return s.withColumn("ok", F.col("total") == F.col("parts"))


def extract_violation_summary(parcel_records: DataFrame) -> DataFrame:
    """Records breaking each value rule, and records where the check is unknown (NULL).

    One scan and one aggregation over the records: every rule becomes a
    Boolean column and is counted, then the single result row becomes one
    row per rule.
    """
    fmv = PARCEL.decode(rec(), "FMV", "decimal(11,0)")
    parts = reduce(lambda a, b: a + b, [PARCEL.decode(rec(), n) for n in FMV_PARTS])
    total = PARCEL.decode(rec(), "TOTREGUNIT", "bigint")
    units = reduce(lambda a, b: a + b, [PARCEL.decode(rec(), n, "bigint") for n in UNIT_PARTS])
    rules = {"fmv_identity": fmv == parts}
    for snap in SNAPSHOTS:
        avt, ext, txbl = (PARCEL.decode(rec(), f"{snap}{x}") for x in ("AVT", "EXT", "TXBL"))
        rules[f"txbl_{snap}"] = txbl == (avt - ext)
    rules["regulated_units"] = total == units
    tc = F.trim(PARCEL.decode(rec(), "TC"))
    bc = F.trim(PARCEL.decode(rec(), "BC"))
    rules["population"] = ~F.coalesce((tc == "3") | (bc == "R0"), F.lit(False))
    return rule_summary(parcel_records, rules)


def rule_summary(records: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: records breaking it, records where it is unknown (NULL), and all records.

    All rules are counted in one scan and one global aggregation (partial
    counts per task, one row after the shuffle); the single result row is then
    turned into one row per rule.
    """
    flags = records.select(*[c.alias(f"r{i}") for i, c in enumerate(rules.values())])
    aggs = [F.count(F.lit(1)).alias("records")]
    for i in range(len(rules)):
        aggs += [F.count_if(~F.col(f"r{i}")).alias(f"b{i}"), F.count_if(F.col(f"r{i}").isNull()).alias(f"u{i}")]
    one = flags.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"b{i}").alias("broken"),
                              F.col(f"u{i}").alias("unknown"), F.col("records").alias("records"))
                     for i, name in enumerate(rules)])
    return one.select(F.inline(rows))


def taxable_basis_by_flag(records: DataFrame) -> DataFrame:
    """Per record and snapshot: the billable basis chosen by the bill flag.

    'T' takes the transitional billable value (AVT - EXT), 'A' the actual one
    (AAVT - AEXT); any other flag leaves the basis empty. ``matches`` tells
    whether the stated taxable value equals the chosen basis.
    """
    items = []
    for s in SNAPSHOTS:
        def d(x: str, s: str = s) -> Column:
            return PARCEL.decode(rec(), f"{s}{x}")
        items.append(F.struct(
            F.lit(s).alias("snapshot"), F.trim(d("TXBLFLG")).alias("flag"),
            (d("AVT") - d("EXT")).cast("decimal(12,0)").alias("transitional"),
            (d("AAVT") - d("AEXT")).cast("decimal(12,0)").alias("actual"),
            d("TXBL").alias("txbl")))
    long = records.select("rec_id", PARCEL.decode(rec(), "PID", "bigint").alias("pid"), F.inline(F.array(*items)))
    basis = F.when(F.col("flag") == "T", F.col("transitional")).when(F.col("flag") == "A", F.col("actual"))
    kind = F.when(F.col("flag") == "T", "transitional").when(F.col("flag") == "A", "actual")
    return long.select("rec_id", "pid", "snapshot", "flag", "transitional", "actual", kind.alias("basis"),
                       basis.alias("taxable_basis"), "txbl", (F.col("txbl") == basis).alias("matches"))


# Building-class prefixes and the valuation module their descriptive fields come from.
# The layout says these fields "depend on the BC" without giving the map, so it is a parameter.
DEFAULT_CLASS_SOURCES = {"A": "RES", "B": "RES", "C0": "RES", "R": "CDU"}
# source system column behind each class-dependent field, per module (from the layout notes)
CLASS_DEPENDENT_FIELDS = {
    "STORY": {"RES": "RES.CNS_STORIES", "COM": "COM.CNS_STORIES", "CDU": "CDU.CNS_STORIES"},
    "BPROX": {"RES": "RES.CNS_ROOF_STRUCT", "COM": "COM.CNS_USRFLD_200", "CDU": "CDU.CNS_INT_WALL_1"},
    "EXTEN": {"RES": "RES.CNS_ROOF_COVER", "COM": "COM.CNS_USRFLD_201", "CDU": "CDU.CNS_INT_CNDTN"},
    "CONSQUAL": {"RES": "RES.CNS_GRADE", "COM": "COM.CNS_GRADE", "CDU": "CDU.CNS_BEDRM_FUNC"},
    "CONSTEQS": {"RES": "RES.CNS_GRADE", "COM": "COM.CNS_GRADE", "CDU": "CDU.CNS_BEDRM_FUNC"},
    "CONSTY": {"RES": "RES.CNS_FOUNDATION", "COM": "COM.CNS_USRFLD_84", "CDU": "CDU.CNS_UNIT_LOCN2"},
    "STYLE": {"RES": "RES.CNS_STYLE", "COM": "COM.CNS_STYLE", "CDU": "CDU.CNS_STYLE"},
    "BSMTYP": {"RES": "RES.CNS_USRFLD_81", "CDU": "CDU.CNS_HEAT_TYPE"},
    "BSMGRADE": {"RES": "RES.CNS_USRFLD_82", "CDU": "CDU.CNS_AC_TYPE"},
}


def class_module(bc: Column, class_sources: dict[str, str] | None = None, default: str = "COM") -> Column:
    """Valuation module of a building class by its longest matching prefix."""
    m = class_sources or DEFAULT_CLASS_SOURCES
    out = F.lit(default)
    for prefix in sorted(m, key=len):
        out = F.when(bc.startswith(prefix), F.lit(m[prefix])).otherwise(out)
    return F.when(bc.isNull() | (bc == ""), F.lit(None).cast("string")).otherwise(out)


def class_dependent_source(records: DataFrame, class_sources: dict[str, str] | None = None) -> DataFrame:
    """Descriptive building fields read from the module the building class selects.

    A field without a source in that module is NULL; ``<field>_from`` names the
    source column the value stands for.
    """
    bc = F.trim(PARCEL.decode(rec(), "BC"))
    base = records.select("rec_id", PARCEL.decode(rec(), "PID", "bigint").alias("pid"), bc.alias("bc"),
                          *[PARCEL.decode(rec(), n).alias(f"_{n}") for n in CLASS_DEPENDENT_FIELDS])
    base = base.withColumn("module", class_module(F.col("bc"), class_sources))
    cols = ["rec_id", "pid", "bc", "module"]
    for n, by_mod in CLASS_DEPENDENT_FIELDS.items():
        src = F.lit(None).cast("string")
        for mod, name in by_mod.items():
            src = F.when(F.col("module") == mod, F.lit(name)).otherwise(src)
        cols += [F.when(src.isNotNull(), F.col(f"_{n}")).alias(n.lower()), src.alias(f"{n.lower()}_from")]
    return base.select(*cols)


def condo_lot_summary(condo_lots: DataFrame) -> DataFrame:
    """Per condo: distinct (block, lot) billing lots, block and lot range, row count."""
    return condo_lots.groupBy("condo_pid").agg(
        F.count_distinct(F.when(F.col("lot").isNotNull(), F.struct("block", "lot"))).alias("totlot"),
        F.min("block").alias("miblock"), F.max("block").alias("mxblock"),
        F.min("lot").alias("milot"), F.max("lot").alias("mxlot"),
        F.count(F.lit(1)).alias("lots"))


def condo_lot_reconcile(condo_records: DataFrame, condo_lots: DataFrame) -> DataFrame:
    d = CONDO.decode
    r = condo_records.select(
        "rec_id", d(rec(), "PID", "bigint").alias("pid"), d(rec(), "TOTLOT", "bigint").alias("stated_totlot"),
        *[d(rec(), n, "int").alias(f"stated_{n.lower()}") for n in ("MIBLOCK", "MXBLOCK", "MILOT", "MXLOT")])
    s = condo_lot_summary(condo_lots).drop("lots")
    j = r.join(s, r["pid"] == s["condo_pid"], "left")
    names = ["totlot", "miblock", "mxblock", "milot", "mxlot"]
    match = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"stated_{n}") == F.col(n), F.lit(False)) for n in names])
    return j.select("rec_id", "pid", *[c for n in names for c in (f"stated_{n}", n)], match.alias("match"))


# assessment-change stages of the condo file and the letter their field names carry
CHANGE_STAGES = {"tentative": "", "change_by_notice": "I", "final": "F", "remission": "R"}


def condo_change_rollup(condo_records: DataFrame) -> DataFrame:
    """Per condo (borough, condo number) and stage: summed equalisation and physical changes.

    Sums of the equalisation (land, total) and physical decrease/increase
    (land, total) amounts over the condo's records, the net physical change
    (increase - decrease, total), counts of records with a non-zero change of
    each kind, and the sums of the stated net and count fields for comparison.
    """
    d = CONDO.decode
    items = []
    for stage, x in CHANGE_STAGES.items():
        items.append(F.struct(
            F.lit(stage).alias("stage"),
            d(rec(), f"AV{x}EQLL").alias("eq_land"), d(rec(), f"AV{x}EQLT").alias("eq_total"),
            d(rec(), f"AV{x}DECL").alias("dec_land"), d(rec(), f"AV{x}INCL").alias("inc_land"),
            d(rec(), f"AV{x}DECT").alias("dec_total"), d(rec(), f"AV{x}INCT").alias("inc_total"),
            d(rec(), f"NET{x}PHYCHG").alias("stated_net"),
            d(rec(), f"CNT{x}EQCHG", "bigint").alias("stated_cnt_eq"),
            d(rec(), f"CNT{x}PHYDEC", "bigint").alias("stated_cnt_dec"),
            d(rec(), f"CNT{x}PHYINC", "bigint").alias("stated_cnt_inc")))
    long = condo_records.select(d(rec(), "BORO").alias("boro"), d(rec(), "CONDNO", "int").alias("condno"),
                                F.inline(F.array(*items)))
    def nz(c: str) -> Column:
        return F.count_if(F.coalesce(F.col(c), F.lit(0)) != 0)
    g = long.groupBy("boro", "condno", "stage").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum(c).alias(c) for c in ("eq_land", "eq_total", "dec_land", "inc_land", "dec_total", "inc_total")],
        nz("eq_total").alias("cnt_eq"), nz("dec_total").alias("cnt_dec"), nz("inc_total").alias("cnt_inc"),
        F.sum("stated_net").alias("stated_net"), F.sum("stated_cnt_eq").alias("stated_cnt_eq"),
        F.sum("stated_cnt_dec").alias("stated_cnt_dec"), F.sum("stated_cnt_inc").alias("stated_cnt_inc"))
    return g.withColumn("net_phys", F.col("inc_total") - F.col("dec_total"))


def record_length_ok(records: DataFrame, layout: Layout) -> Column:
    return F.length(rec()) == RECORD_LENGTH[layout.name]


# condo value snapshots: last-year tentative/final and current tentative/final
CONDO_SNAPSHOTS = ["OT", "OF", "T", "F"]
# the condo file's value identity changed on this date: before it FMV = FMVB + FMVL
CONDO_FULL_IDENTITY_FROM = "2012-01-18"


def file_date(file_name: Column) -> Column:
    """Date of an extract file from the ``D<yymmdd>`` part of its name (NULL when absent)."""
    ymd = F.regexp_extract(file_name, r"\.D([0-9]{6})", 1)
    return F.when(ymd != "", F.try_to_date(ymd, "yyMMdd"))


def condo_fmv_parts(file_date: Column) -> tuple[Column, Column]:
    """(early, parts): whether the file predates the full identity, and the sum of value parts for its form."""
    d = CONDO.decode
    early = F.coalesce(file_date < F.lit(CONDO_FULL_IDENTITY_FROM).cast("date"), F.lit(False))
    full_parts = d(rec(), "FMVB") + d(rec(), "SPFEATVAL") + d(rec(), "OUTBLGVAL") + d(rec(), "FMVL")
    early_parts = d(rec(), "FMVB") + d(rec(), "FMVL")
    return early, F.when(early, early_parts).otherwise(full_parts)


def condo_fmv_identity_check(condo_records: DataFrame) -> DataFrame:
    """Condo value identity by file date: FMVB + SPFEATVAL + OUTBLGVAL + FMVL, or FMVB + FMVL for older files.

    ``rule`` tells which form applied ('full', or 'early' for files dated
    before 2012-01-18); a file without a date takes the full form.
    """
    d = CONDO.decode
    fd = file_date(F.col("file_name"))
    early, parts = condo_fmv_parts(fd)
    s = condo_records.select(
        "rec_id", d(rec(), "PID", "bigint").alias("pid"), fd.alias("file_date"),
        F.when(early, "early").otherwise("full").alias("rule"), d(rec(), "FMV", "decimal(11,0)").alias("fmv"),
        parts.cast("decimal(12,0)").alias("parts"))
    diff = (F.col("fmv") - F.col("parts")).cast("decimal(13,0)")
    return s.select("rec_id", "pid", "file_date", "rule", "fmv", "parts", diff.alias("diff"), (diff == 0).alias("ok"))


def condo_taxable_value_check(condo_records: DataFrame) -> DataFrame:
    """Condo billable value = assessed total - exempt total, per record and snapshot."""
    items = []
    for s in CONDO_SNAPSHOTS:
        avt, ext, txbl = (CONDO.decode(rec(), f"{s}{x}") for x in ("AVT", "EXT", "TXBL"))
        items.append(F.struct(F.lit(s).alias("snapshot"), avt.alias("avt"), ext.alias("ext"), txbl.alias("txbl")))
    long = condo_records.select("rec_id", CONDO.decode(rec(), "PID", "bigint").alias("pid"), F.inline(F.array(*items)))
    billable = (F.col("avt") - F.col("ext")).cast("decimal(12,0)")
    return long.select("rec_id", "pid", "snapshot", "avt", "ext", "txbl", billable.alias("billable"),
                       (F.col("txbl") == billable).alias("ok"))


def condo_extract_violation_summary(condo_records: DataFrame) -> DataFrame:
    """Condo records breaking each condo value rule, and records where the check is unknown.

    Rules: the value identity in the form of the file's date (see
    ``condo_fmv_identity_check``), billable value = assessed - exempt for the
    four snapshots, and the file population (no tax class 3).
    """
    d = CONDO.decode
    _, parts = condo_fmv_parts(file_date(F.col("file_name")))
    rules = {"fmv_identity": d(rec(), "FMV", "decimal(11,0)") == parts}
    for snap in CONDO_SNAPSHOTS:
        avt, ext, txbl = (d(rec(), f"{snap}{x}") for x in ("AVT", "EXT", "TXBL"))
        rules[f"txbl_{snap}"] = txbl == (avt - ext)
    rules["population"] = ~F.coalesce(F.trim(d(rec(), "TC")) == "3", F.lit(False))
    return rule_summary(condo_records, rules)
