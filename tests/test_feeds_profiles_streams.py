"""Feed parsing, profiles and the streaming laws on small built inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

from quarry.operators import cleaning, profiling, survey

FEED = "file_id long, source string, file_name string, fetched_at timestamp_ntz, payload binary"


def rates_xml(date, rates):
    body = "".join(
        f'<Valute ID="{i}"><NumCode>{n}</NumCode><CharCode>{c}</CharCode><Nominal>1</Nominal>'
        f"<Name>{name}</Name><Value>{v}</Value></Valute>"
        for i, n, c, name, v in rates
    )
    return f'<?xml version="1.0" encoding="windows-1251"?><ValCurs Date="{date}" name="x">{body}</ValCurs>'.encode("cp1251")


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "a", 1.0), (3, "b", None)], "id long, s string, d double")
    got = {r["column_name"]: (r["data_type"], r["null_count"]) for r in profiling.null_profile(df).collect()}
    assert got == {"s": ("string", 1), "d": ("double", 2)}
    card = {r["column_name"]: r["n_distinct"] for r in profiling.cardinality_profile(df).collect()}
    assert card == {"s": 2}


def test_histogram_constant_values_and_law(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "spent double")
    got = survey.histogram(df, "spent").orderBy("bin").collect()
    assert len(got) == 10 and sum(r["n"] for r in got) == 2
    assert got[0]["lower"] == 4.5 and math.isclose(got[-1]["upper"], 5.5)


def test_kde_integrates_to_one(spark):
    values = [float((i * 37) % 101) for i in range(400)] + [50.0] * 20  # spread values with repeats
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0)], "g string, v double")
    rows = profiling.grouped_kde(df, "g", "v").collect()
    assert {r["g"] for r in rows} == {"a"} and len(rows) == 1000
    xs = sorted((r["point"], r["x"], r["density"]) for r in rows)
    area = sum((xs[i + 1][1] - xs[i][1]) * (xs[i][2] + xs[i + 1][2]) / 2 for i in range(len(xs) - 1))
    assert abs(area - 1) < 0.02


def test_one_hot_and_impute(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, True), (3, "b", False), (4, "a", False)], "id long, c string, m boolean")
    flags = cleaning.one_hot_columns(df, 5, ["c"]).collect()
    assert {r["id"]: (r["c_a"], r["c_b"]) for r in flags} == {1: (1, 0), 2: (0, 0), 3: (0, 1), 4: (1, 0)}
    filled = {r["id"]: (r["c"], r["m"]) for r in cleaning.impute_missing(df, ["c", "m"]).collect()}
    assert filled[1] == ("a", False) and filled[2] == ("a", True)


def trips_rows():
    rows = []
    for i in range(90):
        pickup = dt.datetime(2020, 1, 1 + i % 4, i % 24) if i % 11 else None
        vendor = ["1", "2", "VTS", None][i % 4] if i % 7 else "2"
        rows.append((vendor, pickup, pickup, 1, 1.0, 1 + i % 3, "N", 132, 1, 1 + i % 2,
                     float(i), 0.0, 0.5, float(i % 5) if i % 9 else None, 0.0, 0.3, float(i) - 0.25, 2.5))
    return rows + rows[:5]


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    import numpy as np

    from quarry.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    hot = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]  # one group holds most rows, many ties
    rest = [("g%d" % (i % 7), float(rng.normal())) for i in range(400)] + [(None, 1.0), (None, 3.0), ("one", 2.0)]
    df = spark.createDataFrame(hot + rest + [("hot", None)], "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, "k", "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    groups = {}
    for k, v in hot + rest:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        for name, q in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert math.isclose(got[k][name], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)
        assert got[k]["n"] == len(vals)


def append_files(spark, data_dir, files):
    """Add one part file with these (file_id, source, fetched_at, payload) rows to the feed_files table, a folder."""
    rows = [(i, source, f"{source}/{i}", fetched, bytearray(payload)) for i, source, fetched, payload in files]
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{data_dir}/feed_files.parquet")


def trip_line(pickup, tip):
    return f"1,{pickup} 00:10:00,{pickup} 00:20:00,1,1.5,1,N,132,4,1,7,0.5,0.5,{tip},0,0.3,9.8,2.5\n"
