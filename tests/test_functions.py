"""Column helpers and exact quantiles on small rows built here, odd ones
included (NULL, NaN, ties, a group holding most rows, a single value)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from leadflow.functions.copies import drop_copies
from leadflow.functions.quantiles import with_ordered_bits
from leadflow.functions import (
    exact_quantiles, null_if_missing, parse_day_first_date, parse_mixed_date, pct, strip_unicode_space, title_case_runs,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_mixed_dates_month_first_and_junk(spark):
    got = _one(spark, parse_mixed_date("x"), [
        "2024-03-05", "03/05/2024", "05-Mar-2024", "2024-03-05 17:45:00", "March 05, 2024",
        "03-05-2024", "2024-02-30", "N/A", "", "TBD", None])
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, d, d, d, None, None, None, None, None]


def test_day_first_dates(spark):
    assert _one(spark, parse_day_first_date("x"), ["03-04-2025", "31-12-2024", "12/31/2024", None]) == \
        [dt.date(2025, 4, 3), dt.date(2024, 12, 31), None, None]


def test_title_case_runs(spark):
    # Dirty labels as typed into a CRM export (made up for the test).
    got = _one(spark, title_case_runs("x"), [
        "  outbound SDR\t", "OUTBOUND SDR", "mixed-use dev", " West\n", "o'neil 3rd", "", None])
    assert got == ["Outbound Sdr", "Outbound Sdr", "Mixed-Use Dev", "West", "O'Neil 3Rd", "", None]


def test_missing_tokens(spark):
    got = _one(spark, null_if_missing("x"), ["N/A", "n/a", "NULL", "null", "NaN", "None", "#N/A",
                                             "<NA>", "", "NA", "nan", " N/A", "West", None])
    assert got == [None] * 11 + [" N/A", "West", None]


def test_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000), (1, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d", 2)).collect()]
    assert got == [12.5, 1.01, 33.33, None]


def _linear(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def _discrete(values, p):
    v = sorted(values)
    return v[max(0, math.ceil(p * len(v)) - 1)]


@pytest.mark.parametrize("discrete", [False, True])
def test_exact_quantiles_match_brute_force(spark, discrete):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        rows.append(("big", float(rng.randint(-50, 5000))))
    for _ in range(40):
        rows.append(("small", float(rng.randint(0, 9))))
    rows += [("one", 42.0), ("nulls", None), ("nulls", float("nan")), (None, 3.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, keys=["g"], discrete=discrete).collect()}
    ref = _discrete if discrete else _linear
    for g in ["big", "small", "one", None]:
        vals = [v for k, v in rows if k == g and v is not None and not math.isnan(v)]
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(ref(vals, p), abs=1e-9), (g, p)
    assert "nulls" not in got


def test_exact_global_quantiles_and_empty_input(spark):
    vals = [float(x) for x in np.random.default_rng(3).integers(0, 100000, 5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).collect()
    assert len(r) == 1 and r[0]["n"] == 5000
    for i, p in enumerate([0.25, 0.5, 0.75]):
        assert r[0][f"q{i}"] == pytest.approx(_linear(vals, p))
    empty = exact_quantiles(df.where("v < 0"), "v", [0.5]).collect()
    assert len(empty) == 1 and empty[0]["n"] == 0 and empty[0]["q0"] is None


def test_ordered_bits_follow_the_order_of_doubles(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2 ** 63, 20_000, np.int64).view(float)
    edges = [0.0, 5e-324, 2.2250738585072014e-308, 1.7976931348623157e308, math.inf, 1.0, 3.0, 0.1]
    edges += [2.0 ** e * f for e in range(-1074, 1023, 7) for f in (1.0, 1 - 2 ** -53, 1 + 2 ** -52)]
    values = np.concatenate([values[~np.isnan(values)], edges])
    values = np.concatenate([values, -values])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    want = np.abs(values).view(np.int64) * np.where(values < 0, -1, 1)
    assert [r[0] for r in with_ordered_bits(df, "v", "bits").select("bits").collect()] == want.tolist()


def test_drop_copies_keeps_one_row_per_key(spark):
    rows = [(i % 900, str(i % 900)) for i in range(1000)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "k long, text string").repartition(7)
    want = sorted(((i, str(i)) for i in range(900)), key=str) + [(None, None)]
    for bits in (1 << 16, 64):  # the smaller filter has every bit set
        assert sorted(map(tuple, drop_copies(df, ["k"], bits).collect()), key=str) == sorted(want, key=str)
    assert drop_copies(df.where("false"), ["k"]).count() == 0


def test_drop_copies_shuffles_keys_and_repeated_rows_only(spark):
    df = spark.range(100).selectExpr("id % 90 AS k", "repeat('long text', 50) AS text")
    union = drop_copies(df, ["k"])._jdf.queryExecution().optimizedPlan()
    unique, repeated = (union.children().apply(i).toString() for i in range(2))
    rows, marks = unique.split("Aggregate", 1)
    assert "repeat" in rows or "long text" in rows
    assert "long text" not in marks and "Aggregate" in repeated


def test_quantiles_count_values_without_copies_once(spark, tmp_path):
    spark.range(100).selectExpr("id % 90 AS k", "id % 3 AS g", "CAST(id % 90 AS double) AS v").write.parquet(f"{tmp_path}/rows")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is reused
    rows = drop_copies(session.read.parquet(f"{tmp_path}/rows"), ["k"])
    plan = exact_quantiles(rows, "v", [0.5], keys=["g"])._jdf.queryExecution().executedPlan().toString()
    # The keys are read once, and so are the rows with and those without copies.
    assert plan.count("FileScan") == 3


def test_strip_unicode_space(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1c <= c <= 0x1f]
    texts = [s + "a" + s + "b" + s + "\n" for s in spaces] + ["".join(spaces), "", None, "\u200bx\u200b", "\x1cx"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = ["a" + s + "b" for s in spaces] + ["", "", None, "\u200bx\u200b", "\x1cx"]
    assert [r[0] for r in df.select(strip_unicode_space("t")).collect()] == want
