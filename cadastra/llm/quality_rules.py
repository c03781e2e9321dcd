"""Quality rules: a table of thresholds compiled into one projection of DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that it for on with as was are be by this an or from at not have
der die das und ist von den nicht zu mit dem des ein eine für sich als auf im es auch
le la les de du des et un une en est que pour dans qui au sur ne pas par il
el los las del y es se no por con para su lo como más una al
""".split()
#: Runs between them are words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A document passes if ``measure`` lies between ``least`` and ``most``, both included; an undefined ratio passes."""

    measure: str
    least: float
    most: float


#: What running prose in languages written with spaces keeps to.
PROSE_RULES = (
    Rule("n_words", 50, 1_000_000),
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", 0, 0.1),
    Rule("exclamations_per_word", 0, 0.3),
    Rule("stop_word_share", 0.05, 1),
    Rule("repeated_line_share", 0, 0.5),
    Rule("cut_line_share", 0, 0.5),
    Rule("repeated_word_share", 0, 0.5),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once, also where ``use`` looks at it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a run of ``width`` words which the text holds twice or more.

    Runs are told apart by 64-bit hashes. Sorted by hash, equal runs are
    neighbours, so the work grows with the text's length and not with its square.
    """
    def behind(at: Column, k: int) -> Column:
        return F.transform(at, lambda x: x + k)

    def count(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0)))
        runs = F.sort_array(F.transform(starts, lambda _, i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(width))).alias("run"), i.alias("at"))))
        return bound(runs, lambda r: bound(
            F.transform(F.filter(r, lambda x, i: (x["run"] == F.get(r, i - 1)["run"]) | (x["run"] == F.get(r, i + 1)["run"])), lambda x: x["at"]),
            lambda found: F.size(reduce(F.array_union, (behind(found, k) for k in range(width))))))

    return bound(words, count)


def text_counts(text: Column) -> list[Column]:
    """Counts over one whole text; a missing text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda n, x: n + F.char_length(x)).alias("word_chars"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
        repeated_window_words(w).alias("n_repeat_words")))
    by_line = bound(lines, lambda own: F.struct(
        F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"),
        F.size(F.filter(own, lambda line: line.rlike(r"(?:\.\.\.|…)[\x20\x09-\x0D]*$"))).alias("n_cut_lines")))
    return [counts.alias("by_word"), by_line.alias("by_line"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"), F.regexp_count(text, F.lit("!")).alias("n_exclamations")]


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_exclamations", "n_lines", "n_cut_lines"]
#: Measures that rules may use besides the counts themselves.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "cut_line_share": ("n_cut_lines", "n_lines"),
}


def measure(name: str) -> Column:
    if name in RATIOS:
        part, whole = RATIOS[name]
        return F.try_divide(F.col(part), F.col(whole))
    if name not in COUNTS:
        raise ValueError(f"unknown measure {name!r}; known are {[*COUNTS, *RATIOS]}")
    return F.col(name)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Names of the measures whose rule a document breaks, for rows that hold the counts."""
    return F.array_compact(F.array(*(F.when(~measure(r.measure).between(r.least, r.most), r.measure) for r in rules))).cast("array<string>")


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """Counts of each whole text and the rules that it breaks.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, the columns of ``COUNTS``
    and ``broken``, the measures outside their bounds (empty for a good
    document). Words are runs without ASCII white space; ``n_dup_lines`` are
    lines with a word that equal an earlier one. A missing text counts as
    empty, repeated rows are judged one by one, an empty table gives an empty
    result, and other columns are not looked at. Rows are judged where they
    are: nothing is shuffled.
    """
    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *text_counts(F.col("text"))).select(
        "doc_id", "by_word.*", "by_line.*", "n_symbols", "n_exclamations")
    counted = counted.select("doc_id", *(F.col(c).cast("bigint").alias(c) for c in COUNTS))
    return counted.withColumn("broken", broken_rules(rules))


def good_by_rules(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """The documents, with all their columns, that break no rule."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), *text_counts(F.col("text")))
    flat = rows.select("doc", "by_word.*", "by_line.*", "n_symbols", "n_exclamations")
    return flat.where(F.size(broken_rules(rules)) == 0).select("doc.*")
