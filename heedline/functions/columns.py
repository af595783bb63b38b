"""Reusable column expressions.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation; there are no Python UDFs on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_wiki(c: str | Column = "wiki") -> Column:
    """The wiki code up to its first dot: ``fr.m`` gives ``fr``."""
    return F.substring_index(col(c), ".", 1)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode white space, tabs included)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def wiki_code_of_site(site: str | Column) -> Column:
    """A sitelink's site id with every ``wiki`` removed: ``enwikiquote`` gives ``enquote``."""
    return F.replace(col(site), F.lit("wiki"), F.lit(""))


def title_prefix(title: str | Column = "title") -> Column:
    """Trimmed text before the first ':'; NULL when the title has no ':'."""
    t = col(title)
    return F.when(F.instr(t, ":") > 0, strip_ws(F.substring_index(t, ":", 1)))


def after_first_colon(title: str | Column = "title") -> Column:
    """Text after the first ':' (the whole title when there is none)."""
    t = col(title)
    return F.call_function("substr", t, F.instr(t, ":") + F.lit(1))



def hour_key(ts: str | Column = "datehour") -> Column:
    """The ``yyyyMMddHH`` key of an hour."""
    return F.date_format(col(ts), "yyyyMMddHH")
