"""Column expressions: calendar keys, NULL-safe ratios, rounding and hashing.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caclens.schemas import CHANNELS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date; NULL stays NULL."""
    return F.trunc(_col(d), "week")


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month; NULL stays NULL."""
    return F.trunc(_col(d), "month")


def count_flag(cond: ColumnOrName) -> Column:
    """Aggregate: rows where the condition is true.  NULL counts as false."""
    return F.count_if(_col(cond))


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Quotient of doubles; NULL for a zero or NULL divisor."""
    den_d = _col(den).cast("double")
    return _col(num).cast("double") / F.nullif(den_d, F.lit(0.0))


def round_half_away(x: ColumnOrName, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties away from zero.

    The value is scaled by 10^digits, rounded to a whole number and scaled
    back, all in doubles.  Rounding the scaled double rather than the decimal
    form keeps results such as 10000.05 / 2 = 5000.02 that a decimal rounding
    would turn into 5000.03.
    """
    scale = float(10 ** digits)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(num: ColumnOrName, den: ColumnOrName, digits: int) -> Column:
    """``safe_divide`` followed by ``round_half_away``."""
    return round_half_away(safe_divide(num, den), digits)


def md5_uniform(key: ColumnOrName, seed: str | int | Column) -> Column:
    """Deterministic uniform draw in [0, 1) from a key and a seed.

    The first eight hex digits of md5("<seed>:<key>") read as an unsigned
    32-bit integer and divided by 2^32.  It depends only on the key text,
    never on partitioning or row order, and DuckDB can compute the same value.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


# Leading or trailing Unicode white space: spaces, tabs, no-break spaces and the like.
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def clean_channel(raw: ColumnOrName) -> Column:
    """Map a raw channel spelling to the clean vocabulary, or NULL.

    Trims Unicode white space at both ends, lower-cases, turns '-' into '_'
    and keeps the result only when it is one of the five channel names.  A
    non-ASCII letter is not folded to ASCII, so such spellings give NULL.
    """
    v = F.translate(F.lower(F.regexp_replace(_col(raw), _EDGE_SPACE, "")), "-", "_")
    return F.when(v.isin(*CHANNELS), v)


def clean_state(raw: ColumnOrName) -> Column:
    """A state code without Unicode white space at its ends, in upper case; NULL stays NULL."""
    return F.upper(F.regexp_replace(_col(raw), _EDGE_SPACE, ""))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(_col(later), _col(earlier))
