"""Text expressions for catalog names and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_before_underscore(c: Column) -> Column:
    """Text before the first ``_``; NULL when there is none, empty when it starts with ``_``."""
    return F.when(F.instr(c, "_") > 0, F.substring_index(c, "_", 1))


def strip_upper(c: Column) -> Column:
    """Blanks stripped at both ends, upper case (code normalisation)."""
    return F.upper(F.trim(c))


def truncate_display(c: Column, n: int = 15, ellipsis: str = "...") -> Column:
    """First ``n`` characters plus an ellipsis when longer than ``n``; NULL stays NULL."""
    return F.when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit(ellipsis))).otherwise(c)


def base64_text(c: Column) -> Column:
    """Standard base64 (padded, one line) of the UTF-8 bytes of ``c``."""
    return F.base64(F.encode(c, "UTF-8"))


def search_terms(query: str | None) -> list[str]:
    """Whitespace-split terms of a smart search; empty list for an empty query."""
    return [t for t in (query or "").split() if t]


def smart_match(c: Column, query: str | None) -> Column:
    """Every term of ``query`` occurs in ``c``, both lower-cased (Unicode).

    An empty query matches everything; a NULL value matches only the empty query.
    """
    terms = search_terms(query)
    if not terms:
        return F.lit(True)
    low = F.lower(c)
    cond = None
    for t in terms:
        piece = F.coalesce(F.contains(low, F.lit(t.lower())), F.lit(False))
        cond = piece if cond is None else cond & piece
    return cond


def regex_match(c: Column, pattern: str, ignore_case: bool = True) -> Column:
    """Java regex search in ``c`` (anchors in the pattern make it whole); FALSE for NULL."""
    p = ("(?i)" if ignore_case else "") + pattern
    return F.coalesce(c.rlike(p), F.lit(False))


def _java_quote(t: str) -> str:
    """Literal text inside a Java regex."""
    return "\\Q" + t.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def highlight(c: Column, query: str | None, open_tag: str = "<mark>", close_tag: str = "</mark>") -> Column:
    """Wrap each non-overlapping, case-insensitive occurrence of any term in tags.

    Terms are tried longest first at each position, so the longer term wins.
    """
    terms = sorted(set(search_terms(query)), key=lambda t: (-len(t), t))
    if not terms:
        return c
    alt = "|".join(_java_quote(t) for t in terms)
    repl = open_tag.replace("\\", "\\\\").replace("$", "\\$") + "$1" + close_tag.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(c, F.lit(f"(?iu)({alt})"), F.lit(repl))
