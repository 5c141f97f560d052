"""Security code forms.

Canonical Chinese codes are ``NNNNNN.EX`` (EX in SH, SZ, BJ); vendors also
send ``sh.600123``, lower-case suffixes, padding and tabs. US symbols come
as ``105.ABCD`` (market, then symbol) or plain, with share classes written
``BRK.B`` or ``BRK/B``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CN_EXCHANGES = ("SH", "SZ", "BJ")


# The white-space characters of a regex ``\s``: space, tab, newline, vertical
# tab, form feed, carriage return. Removed with ``translate``/``trim``, which
# are plain character scans, cheaper than a regex on every landed row.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_all_ws(col: Column) -> Column:
    """Remove every white-space character, tabs included (plain ``trim`` keeps tabs)."""
    return F.translate(col, WHITE_SPACE, "")


def trim_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.trim(col, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def canonical_cn_code(col: Column) -> Column:
    """``sh.600123`` / `` 600123.sh\\t`` to ``600123.SH``; other text only upper-cased; blank is null."""
    s = F.upper(strip_all_ws(col))
    swapped = F.regexp_replace(s, r"^(SH|SZ|BJ)\.(\d+)$", "$2.$1")
    return blank_to_null(swapped)


def vendor_cn_code(canonical: Column) -> Column:
    """``600123.SH`` to ``sh.600123``; null for anything not in canonical form."""
    return F.when(
        canonical.rlike(r"^\d+\.(SH|SZ|BJ)$"),
        F.concat(F.lower(F.regexp_extract(canonical, r"\.(SH|SZ|BJ)$", 1)), F.lit("."),
                 F.regexp_extract(canonical, r"^(\d+)\.", 1)),
    )


def clean_code(col: Column) -> Column:
    """Trim and upper-case a stored code; blank becomes null."""
    return blank_to_null(F.upper(strip_all_ws(col)))


def bare_code_with_suffix(code: Column, suffix: Column) -> Column:
    """Give a bare six-digit code the suffix (e.g. ``'.BJ'``); other codes pass."""
    return F.when(code.rlike(r"^\d{6}$"), F.concat(code, suffix)).otherwise(code)


def code_suffix(code: Column) -> Column:
    """The ``.EX`` part of a canonical code, or '' when there is none."""
    return F.regexp_extract(code, r"(\.[A-Z]+)$", 1)


def us_market(raw: Column) -> Column:
    """Leading all-digit market part of ``105.ABCD``; null when absent."""
    s = F.upper(trim_ws(raw))
    m = F.regexp_extract(s, r"^(\d+)\.", 1)
    return F.when(m != "", m)


def us_symbol(raw: Column) -> Column:
    """Symbol with the market split off first, then ``.`` and ``/`` unified to ``-``."""
    s = F.upper(trim_ws(raw))
    bare = F.regexp_replace(s, r"^\d+\.", "")
    return F.regexp_replace(bare, r"[./]", "-")
