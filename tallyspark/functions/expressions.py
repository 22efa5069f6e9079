"""Column expressions used across the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when text is a plain decimal number ('12', '-0.5', '.3')."""
    return _col(c).rlike(DECIMAL_PATTERN)


def coerce_number(c: Column | str) -> Column:
    """Text to double; anything that is not a decimal number becomes NULL.

    The regular expression guards against Spark's permissive casts (for
    example '1d' or 'NaN' would otherwise parse).
    """
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def coerce_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text to DATE; impossible dates such as '2013-13-45' become NULL."""
    return F.try_to_date(_col(c), fmt)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero, as SQL NUMERIC rounding does.

    The value is first taken to 12 decimal places, so a ratio such as
    6651.299999999999 / 20 (binary noise of 332.565) rounds to 332.57 as the
    decimal figure would. Values too large for that decimal, and NaN or
    infinities, round as plain doubles.
    """
    x = _col(c)
    exact = F.round(x.try_cast("decimal(38,12)"), digits).cast("double")
    return F.coalesce(exact, F.round(x, digits))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def indicator(predicate: Column) -> Column:
    """A predicate as 0/1; an unknown (NULL) outcome counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def add_days(date_col: Column | str, days: Column | str) -> Column:
    """Date plus a (possibly fractional) number of days, truncated to a date.

    NULL days give NULL, like ``date + INTERVAL '1 day' * days``.
    """
    ts = _col(date_col).cast("timestamp_ntz")
    seconds = (_col(days).cast("double") * F.lit(86400.0)).cast("long")
    return F.to_date(F.timestamp_add("SECOND", seconds, ts))


def cut(
    c: Column | str,
    edges: Sequence[float],
    labels: Sequence[str],
    right: bool = True,
    include_lowest: bool = False,
) -> Column:
    """Bin values like ``pandas.cut``: value outside every bin is NULL.

    ``right=True`` makes bins (a, b]; ``right=False`` makes [a, b). Edges may
    be infinite.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("cut needs one label per bin")
    c = _col(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if right:
            lower_ok = (c >= F.lit(lo)) if (include_lowest and i == 0) else (c > F.lit(lo))
            cond = lower_ok & (c <= F.lit(hi)) if not math.isinf(hi) else lower_ok
        else:
            upper_ok = (c <= F.lit(hi)) if (include_lowest and i == len(labels) - 1) else (c < F.lit(hi))
            cond = (c >= F.lit(lo)) & upper_ok if not math.isinf(lo) else upper_ok
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def label_ranges(c: Column | str, bands: Sequence[tuple[float, float, str, bool]], default: str | None = None) -> Column:
    """Label a value by half-open ranges ``[lo, hi)``; ``closed=True`` closes hi.

    Anything outside every band (NULL included) gets ``default``.
    """
    c = _col(c)
    expr = None
    for lo, hi, label, closed in bands:
        upper = (c <= F.lit(hi)) if closed else (c < F.lit(hi))
        cond = (c >= F.lit(lo)) & upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def contains_all(c: Column | str, words: Sequence[str]) -> Column:
    """Lower-cased text contains every word; NULL text gives false."""
    low = F.lower(_col(c))
    cond = None
    for w in words:
        part = low.contains(w.lower())
        cond = part if cond is None else (cond & part)
    return F.coalesce(cond, F.lit(False))


def price_midpoint(c: Column | str, prefix: str) -> Column:
    """Price estimate from text such as '<prefix>500–1000 ₽' or '<prefix>700 ₽'.

    A range gives its midpoint, a single price itself; other text (another
    prefix, 'от 500 ₽', NULL) gives NULL.
    """
    c = _col(c)
    rest = c.substr(F.lit(len(prefix) + 1), F.length(c))
    pattern = r"^\s*([0-9]+)\s*(?:[–-]\s*([0-9]+))?\s*₽\s*$"
    lo = F.regexp_extract(rest, pattern, 1)
    hi = F.regexp_extract(rest, pattern, 2)
    lo_n = F.when(lo != "", lo.cast("double"))
    hi_n = F.when(hi != "", hi.cast("double"))
    value = F.when(hi_n.isNotNull(), (lo_n + hi_n) / F.lit(2.0)).otherwise(lo_n)
    return F.when(c.startswith(prefix), value)
