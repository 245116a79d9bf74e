"""Column expressions: move-name normalisation, spread natures, periods.

Everything here is a built-in Spark expression that stays inside whole-stage
code generation, except :func:`fold_name`, which needs Unicode normalisation
and runs as a vectorised pandas UDF on already-distinct names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A usage ratio counts teams per battle; two teams meet in every battle, so a
# percentage of teams is ratio / 2 * 100.
TEAMS_PER_BATTLE = 2

# A well-formed period is a calendar month written YYYY-MM.
VALID_PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_move_name(name: str) -> str:
    """Normalise a move name as typed by a user: lower-case it, then drop every
    space and hyphen. Apostrophes and all other characters stay."""
    return name.lower().replace(" ", "").replace("-", "")


def normalize_move_key(c: Column | str) -> Column:
    """Column version of :func:`normalize_move_name`."""
    return F.translate(F.lower(_col(c)), " -", "")


def nature_from_spread(c: Column | str) -> Column:
    """Nature of a spread key: its text before the first ':' (whole key if none)."""
    return F.substring_index(_col(c), ":", 1)


def ratio_to_percent(c: Column | str, teams_per_battle: int = TEAMS_PER_BATTLE) -> Column:
    """Turn a per-battle usage ratio into a percentage of teams."""
    return _col(c) / F.lit(float(teams_per_battle)) * F.lit(100.0)


def is_valid_period(c: Column | str) -> Column:
    """True when the period is a YYYY-MM calendar month (false for null)."""
    return F.coalesce(F.regexp_like(_col(c), F.lit(VALID_PERIOD_PATTERN)), F.lit(False))


def period_to_date(c: Column | str) -> Column:
    """First day of the period's month, or null for a malformed period."""
    c = _col(c)
    return F.when(is_valid_period(c), F.to_date(F.concat(c, F.lit("-01"))))


def month_index(c: Column | str) -> Column:
    """Months since year 0 for a valid period (null otherwise); consecutive
    calendar months get consecutive integers."""
    c = _col(c)
    return F.when(
        is_valid_period(c),
        F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1,
    )


def month_to_period(c: Column | str) -> Column:
    """The period whose :func:`month_index` this is."""
    c = _col(c)
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (c % 12 + 1).cast("int"))


def _shift_period(c: Column, months: int) -> Column:
    return F.when(
        is_valid_period(c),
        F.date_format(F.add_months(F.to_date(F.concat(c, F.lit("-01"))), months), "yyyy-MM"),
    )


def previous_period(c: Column | str) -> Column:
    """The calendar month before a valid period (2019-12 for 2020-01)."""
    return _shift_period(_col(c), -1)


def next_period(c: Column | str) -> Column:
    """The calendar month after a valid period (2020-01 for 2019-12)."""
    return _shift_period(_col(c), 1)


def period_from_path(c: Column | str) -> Column:
    """Period of a snapshot file: its file name (last path segment) up to the
    first '_', or the whole name when it has none."""
    return F.substring_index(F.substring_index(_col(c), "/", -1), "_", 1)


def _tidy_one(name: str | None) -> str | None:
    return None if name is None else unicodedata.normalize("NFC", name).strip()


def _fold_one(name: str | None) -> str | None:
    return None if name is None else _tidy_one(name).casefold()


@F.pandas_udf(T.StringType())
def _tidy_series(names: pd.Series) -> pd.Series:
    return names.map(_tidy_one)


def tidy_name(c: Column | str) -> Column:
    """A name in Unicode NFC without outer white space."""
    return _tidy_series(_col(c))


@F.pandas_udf(T.StringType())
def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(_fold_one)


def fold_name(c: Column | str) -> Column:
    """Folded form of a name: Unicode NFC, outer white space removed, then full
    Unicode case folding. Names that fold alike are spelling variants."""
    return _fold_series(_col(c))
