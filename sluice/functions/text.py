"""Text expressions: URL parts by plain string rules, slugs and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.common import col_of

# Scheme prefixes removed before a host is cut from a URL, in removal order.
HOST_SCHEMES = ["android-app://", "http://", "https://"]
# Scheme prefixes removed before a path is cut from a URL.
PATH_SCHEMES = ["http://", "https://"]
# Text that stands for NULL inside a surrogate key.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def _remove_all(c: Column, needles) -> Column:
    for needle in needles:
        c = F.replace(c, F.lit(needle), F.lit(""))
    return c


def url_host(column) -> Column:
    """Host cut from a URL: schemes removed, then cut before the first ``/``, then before the first ``?``.

    Case is kept and schemeless URLs work, unlike a strict URL parser.
    """
    stripped = _remove_all(col_of(column), HOST_SCHEMES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(column) -> Column:
    """Text after the first ``/`` (schemes removed), cut before the first ``?``; fragments stay.

    With no ``/`` the result is the text from the first ``?`` on cut before
    ``?``, which is empty; with neither it is the whole text.
    """
    s = _remove_all(col_of(column), PATH_SCHEMES)
    slash = F.instr(s, "/")
    question = F.instr(s, "?")
    start = F.when(slash > 0, slash + 1).when(question > 0, question).otherwise(F.lit(1))
    rest = F.substring(s, start, 1 << 30)
    return F.split_part(rest, F.lit("?"), F.lit(1))


def url_parameter(column, name: str) -> Column:
    """Value between the first ``name=`` and the next ``&``; NULL when absent or empty.

    A plain substring match, so a longer parameter name ending in ``name=`` matches too.
    """
    c = col_of(column)
    found = F.instr(c, f"{name}=")
    after = F.when(found > 0, F.substring(c, found + len(name) + 1, 1 << 30))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))


def slugify(column) -> Column:
    """Lower-case; runs of spaces and dashes become ``_``; other symbols are dropped;
    a leading digit gets a ``_`` in front; NULL becomes the empty string."""
    c = F.lower(F.coalesce(col_of(column), F.lit("")))
    c = F.regexp_replace(c, r"[ -]+", "_")
    c = F.regexp_replace(c, r"[^a-z0-9_]+", "")
    return F.regexp_replace(c, r"^([0-9])", "_$1")


def slugify_text(text: str | None) -> str:
    """The same rule as ``slugify`` for a Python string (used to name generated columns)."""
    import re
    s = (text or "").lower()
    s = re.sub(r"[ -]+", "_", s)
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return re.sub(r"^([0-9])", r"_\1", s)


def surrogate_key(*columns, null_text: str = SURROGATE_KEY_NULL) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``, NULL written as ``null_text``.

    The default token keeps NULL apart from empty text; keys made with ``null_text=""`` don't.

    Dates render as ``yyyy-MM-dd`` and integers as decimal digits, so keys are
    stable across runs and engines.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(null_text)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
