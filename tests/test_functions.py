"""Column functions against plain-Python definitions on generated strings."""

from __future__ import annotations

import re
import unicodedata
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usagelens.functions import (
    fold_name,
    is_valid_period,
    month_index,
    nature_from_spread,
    next_period,
    normalize_move_key,
    normalize_move_name,
    period_from_path,
    period_to_date,
    previous_period,
    ratio_to_percent,
)

ASCII_TEXT = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=20)
MOVE_TEXT = st.text(alphabet="abcXYZ -'_:/0", max_size=12)
PERIODS = st.one_of(
    st.builds(lambda y, m: f"{y:04d}-{m:02d}", st.integers(1990, 2030), st.integers(0, 13)),
    st.sampled_from(["2019-06-14", "gen7duoou-1500-x.json", "", "2024-1", "2024-010", "abcd-ef"]),
)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(MOVE_TEXT, min_size=1, max_size=20))
def test_move_key_normalisation(spark, names):
    assert _one(spark, names, normalize_move_key) == [normalize_move_name(n) for n in names]


@SETTINGS
@given(st.lists(ASCII_TEXT, min_size=1, max_size=20))
def test_nature_and_period_of_names(spark, keys):
    assert _one(spark, keys, nature_from_spread) == [k.split(":")[0] for k in keys]
    assert _one(spark, keys, period_from_path) == [k.split("/")[-1].split("_")[0] for k in keys]


def _valid(p: str) -> bool:
    return re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", p) is not None


@SETTINGS
@given(st.lists(PERIODS, min_size=1, max_size=20))
def test_period_arithmetic(spark, periods):
    assert _one(spark, periods, is_valid_period) == [_valid(p) for p in periods]
    expected_dates = [date(int(p[:4]), int(p[5:7]), 1) if _valid(p) else None for p in periods]
    assert _one(spark, periods, period_to_date) == expected_dates
    expected_index = [int(p[:4]) * 12 + int(p[5:7]) - 1 if _valid(p) else None for p in periods]
    assert _one(spark, periods, month_index) == expected_index

    def shift(p, k):
        if not _valid(p):
            return None
        i = int(p[:4]) * 12 + int(p[5:7]) - 1 + k
        return f"{i // 12:04d}-{i % 12 + 1:02d}"

    assert _one(spark, periods, previous_period) == [shift(p, -1) for p in periods]
    assert _one(spark, periods, next_period) == [shift(p, 1) for p in periods]


def test_percent_and_folding(spark):
    df = spark.createDataFrame([(0.5,), (None,), (1.5,)], "r double")
    assert [r[0] for r in df.select(ratio_to_percent("r")).collect()] == [25.0, None, 75.0]
    # Made-up names: composed and decomposed accents, case and outer spaces.
    names = ["Renée", "Renée ", " RENÉE", "Straße", "STRASSE", None]
    got = _one(spark, names, fold_name)
    assert got == [None if n is None else unicodedata.normalize("NFC", n).strip().casefold() for n in names]
    assert got[0] == got[1] == got[2] and got[3] == got[4]


def test_format_and_cutoff_of_file_names(spark):
    from usagelens.operators.formats import file_cutoff, file_format

    # Made-up snapshot file names, well-formed and not.
    names = [
        "2024-12_gen7dashmono-1500-d00000052.json",
        "gen6triaddoubles-1630-u00000542.json",
        "2019-06-14_gen9ladderou-0-d1.json",
        "2024-01_a b+c.json",
        "undated.json",
    ]
    assert _one(spark, names, file_format) == ["gen7dashmono", "gen6triaddoubles", "gen9ladderou", None, None]
    assert _one(spark, names, file_cutoff) == [1500, 1630, 0, None, None]
