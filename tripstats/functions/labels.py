"""Trip label expressions: season, time-of-day period and weekday.

Each function takes the name of an input column (or any SQL expression) and
returns a Spark ``Column`` built from built-in SQL functions, so it runs inside
whole-stage code generation. Expressions are written as SQL text and parsed once
by Spark, which keeps building a plan cheap. Times are ``timestamp_ntz``
wall-clock values; bounds are ``TIMESTAMP_NTZ`` literals, so no session time zone
ever applies.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season ranges of the metered feeds: (first day, last day, label). Each range runs
# from 00:00:00 on its first day to 00:00:00 on its last day, both ends included,
# so nearly all of a range's last day falls outside it.
METERED_SEASON_RANGES = (
    ("01-01", "02-28", "winter"),
    ("03-01", "05-31", "spring"),
    ("06-01", "08-31", "summer"),
    ("09-01", "11-30", "autumn"),
    ("12-01", "12-31", "winter"),
)
METERED_SEASON_DEFAULT = "0"

# Season ranges of the for-hire feed, same rule; March to May is called 'Summer'.
FHV_SEASON_RANGES = (
    ("01-01", "02-28", "Winter"),
    ("03-01", "05-31", "Summer"),
)
FHV_SEASON_DEFAULT = "Other"

# Calendar seasons by pickup month, any year.
MONTH_SEASONS = (
    ((12, 1, 2), "Winter"),
    ((3, 4, 5), "Spring"),
    ((6, 7, 8), "Summer"),
    ((9, 10, 11), "Autumn"),
)

# Time-of-day bins on the hour: left-closed, right-open edges and their labels.
METERED_PERIOD_EDGES = (0, 6, 12, 18, 24)
METERED_PERIOD_LABELS = ("midnight", "morning", "afternoon", "evening")
METERED_PERIOD_DEFAULT = "0"
FHV_PERIOD_EDGES = (0, 4, 11, 16, 23)
FHV_PERIOD_LABELS = ("Late Night", "Morning", "Afternoon", "Evening")

# Report-side normalisation of stored period spellings (compared in lower case).
PERIOD_NORMALIZATION = (
    ("midnight", "Late Night"),
    ("morning", "Morning"),
    ("afternoon", "Afternoon"),
    ("evening", "Evening"),
)

_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql_ref(col: str) -> str:
    """SQL text for a column name (quoted) or an expression (left as it is)."""
    return f"`{col}`" if _IDENTIFIER.match(col) else f"({col})"


def sql_text(value: str | None) -> str:
    """A SQL string literal, or NULL."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def wall_clock_sql(text: str) -> str:
    """SQL literal of a wall-clock time given as 'YYYY-MM-DD[ HH:MM:SS]'."""
    stamp = text if " " in text else f"{text} 00:00:00"
    return f"TIMESTAMP_NTZ'{stamp}'"


def in_range_sql(col: str, first: str, end: str) -> str:
    """``first <= col < end`` as SQL, bounds as wall-clock text."""
    ref = sql_ref(col)
    return f"({ref} >= {wall_clock_sql(first)} AND {ref} < {wall_clock_sql(end)})"


def in_year(col: str, year: int) -> Column:
    """``col`` within the calendar year (null is not)."""
    return F.expr(in_range_sql(col, f"{year}-01-01", f"{year + 1}-01-01"))


def season_by_ranges_sql(
    pickup: str, dropoff: str, ranges: Sequence[tuple[str, str, str]], default: str | None,
    year: int = 2019,
) -> str:
    p, d = sql_ref(pickup), sql_ref(dropoff)
    branches = []
    for first, last, label in ranges:
        lo, hi = wall_clock_sql(f"{year}-{first}"), wall_clock_sql(f"{year}-{last}")
        branches.append(f"WHEN {p} BETWEEN {lo} AND {hi} AND {d} BETWEEN {lo} AND {hi} "
                        f"THEN {sql_text(label)}")
    return f"CASE {' '.join(branches)} ELSE {sql_text(default)} END"


def season_by_ranges(
    pickup: str, dropoff: str, ranges: Sequence[tuple[str, str, str]], default: str | None
) -> Column:
    """Label of the first range that holds both times; ``default`` otherwise.

    A null time matches no range.
    """
    return F.expr(season_by_ranges_sql(pickup, dropoff, ranges, default))


def season_metered_sql(pickup: str, dropoff: str, year: int = 2019) -> str:
    return season_by_ranges_sql(pickup, dropoff, METERED_SEASON_RANGES, METERED_SEASON_DEFAULT, year)


def season_fhv_sql(pickup: str, dropoff: str, year: int = 2019) -> str:
    return season_by_ranges_sql(pickup, dropoff, FHV_SEASON_RANGES, FHV_SEASON_DEFAULT, year)


def season_metered(pickup: str, dropoff: str) -> Column:
    """Season label of the metered services ('winter' ... or '0')."""
    return F.expr(season_metered_sql(pickup, dropoff))


def season_fhv(pickup: str, dropoff: str) -> Column:
    """Season label of the for-hire service ('Winter', 'Summer' or 'Other')."""
    return F.expr(season_fhv_sql(pickup, dropoff))


def season_by_month(ts: str) -> Column:
    """Calendar season of the month of ``ts`` in any year; null stays null."""
    month = f"month({sql_ref(ts)})"
    branches = " ".join(f"WHEN {month} IN ({', '.join(map(str, months))}) THEN {sql_text(label)}"
                        for months, label in MONTH_SEASONS)
    return F.expr(f"CASE {branches} END")


def bin_label_sql(
    value: str, edges: Sequence[int], labels: Sequence[str], default: str | None = None
) -> str:
    if len(edges) != len(labels) + 1:
        raise ValueError("edges must have exactly one more entry than labels")
    v = sql_ref(value)
    branches = " ".join(f"WHEN {v} >= {lo} AND {v} < {hi} THEN {sql_text(label)}"
                        for lo, hi, label in zip(edges[:-1], edges[1:], labels))
    return f"CASE {branches} ELSE {sql_text(default)} END"


def bin_label(
    value: str, edges: Sequence[int], labels: Sequence[str], default: str | None = None
) -> Column:
    """Label of the left-closed, right-open bin holding ``value``.

    ``edges`` has one more entry than ``labels``. Values outside every bin, and
    null, get ``default``.
    """
    return F.expr(bin_label_sql(value, edges, labels, default))


def period_metered_sql(ts: str) -> str:
    return bin_label_sql(f"hour({sql_ref(ts)})", METERED_PERIOD_EDGES, METERED_PERIOD_LABELS,
                         METERED_PERIOD_DEFAULT)


def period_fhv_sql(ts: str) -> str:
    return bin_label_sql(f"hour({sql_ref(ts)})", FHV_PERIOD_EDGES, FHV_PERIOD_LABELS, None)


def period_metered(ts: str) -> Column:
    """Metered time-of-day period; a null time gives '0'."""
    return F.expr(period_metered_sql(ts))


def period_fhv(ts: str) -> Column:
    """For-hire time-of-day period; hour 23 and a null time give null."""
    return F.expr(period_fhv_sql(ts))


def ascii_lower_sql(text: str) -> str:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return f"translate({sql_ref(text)}, '{_UPPER_ASCII}', '{_LOWER_ASCII}')"


def normalize_period(label: str) -> Column:
    """Merge stored period spellings; anything unmapped (also null) gives null."""
    lowered = ascii_lower_sql(label)
    branches = " ".join(f"WHEN {lowered} = {sql_text(spelling)} THEN {sql_text(name)}"
                        for spelling, name in PERIOD_NORMALIZATION)
    return F.expr(f"CASE {branches} END")


def weekday_number(ts: str) -> Column:
    """Weekday of the calendar date as 1 (Sunday) to 7 (Saturday)."""
    return F.expr(f"dayofweek({sql_ref(ts)})")


def weekday_name_sql(ts: str) -> str:
    return f"date_format({sql_ref(ts)}, 'EEEE')"


def weekday_name(ts: str) -> Column:
    """Full English weekday name, 'Sunday' to 'Saturday'."""
    return F.expr(weekday_name_sql(ts))


def stripped(col: str) -> Column:
    """Text without any white space around it."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
