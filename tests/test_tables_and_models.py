"""Catalog tables, landed CSV files, safe replacement and published models, on small built rows.

All landed files here are made up for the tests, damaged lines included.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from quarry.operators import cleaning, naive_bayes
from quarry.plans import models, taxi

FEED = "file_id long, source string, file_name string, fetched_at timestamp_ntz, payload binary"
HEADER = "VendorID,pickup,dropoff,n,dist,rate,flag,pu,do,pay,fare,extra,mta,tip,tolls,imp,total,cong"
LINE = '{},2020-01-0{} 10:00:00,2020-01-01 00:20:00,1,1.5,1,"N,132,4,1,7,0.5,0.5,n/a,0,0.3,9.8,2.5'


def landed(spark, folder, payloads):
    """A table folder whose feed holds these texts as trip files."""
    rows = [(i, "trip_csv", "same.csv", dt.datetime(2020, 1, 1), bytearray(p.encode())) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{folder}/feed_files.parquet")
    return folder


def test_trip_table_takes_the_date_as_text(spark, tmp_path):
    folder = landed(spark, str(tmp_path / "in"), [f"{HEADER}\n{LINE.format(1, 1)}\n{LINE.format(2, 'x')}\n"])
    for _ in range(2):
        got = taxi.trip_table_overwrite(spark, folder)
        assert sorted((r["vendor_id"], r["tpep_pickup_datetime"], r["total_amount"]) for r in got.collect()) == [("1", "2020-01-01", 9.8), ("2", None, 9.8)]


def test_types_are_inferred_over_all_files(spark, tmp_path):
    files = ["a,b,c,t\n1,2,x,2020-01-01 10:00:00\r\n-3,,n/a,\n", "b,a,d,A\n2.5,4,,1\n7\n,,,,,8\n", "h"]
    folder = landed(spark, str(tmp_path / "in"), files)
    got = taxi.trip_csv_inferred_scan(spark, folder, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [
        ("A", "bigint", 1, 4), ("a", "bigint", 3, 2), ("b", "double", 3, 2), ("c", "string", 1, 4), ("d", "string", 0, 5), ("h", "string", 0, 5), ("t", "timestamp", 1, 4),
    ]
    table = spark.read.parquet(str(tmp_path / "out"))
    assert dict(table.dtypes)["b"] == "double" and sorted(r["b"] for r in table.where("b IS NOT NULL").collect()) == [2.0, 2.5, 7.0]


def test_names_are_looked_up_once_per_file(spark, tmp_path, monkeypatch):
    files = ["a,a,b\n1,2,3\r\n\r\n9\n", "b,a\r\nn/a,7\r", "b,a\r\nn/a,7\r", "", "\r", "a"]
    folder = landed(spark, str(tmp_path / "in"), files)
    plans, first = [], type(spark.range(1)).first
    monkeypatch.setattr(type(spark.range(1)), "first", lambda df: (plans.append(df._jdf.queryExecution().optimizedPlan().toString()), first(df))[1])
    got = taxi.trip_csv_inferred_scan(spark, folder, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("", "string", 0, 4), ("a", "bigint", 4, 0), ("b", "bigint", 1, 3)]
    assert sorted(r["a"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 7, 7, 9]
    lines, _, whole_files = plans[0].partition("Generate posexplode")
    assert "array_position" in whole_files and "array_position" not in lines


def test_results_of_two_inputs_stay_readable(spark, small_dir, odd_dir):
    for job in (taxi.trip_csv_ingest, taxi.trip_daily_cost_report, taxi.trip_daily_tips_mart):
        one = job(spark, small_dir)
        n = one.count()
        job(spark, odd_dir)
        job(spark, small_dir)
        assert sum(1 for _ in one.collect()) == n


def test_index_equals_sparks_own(spark):
    values = [v for k, v in enumerate(["b", "a", "ä", "", "Z", "🙂", "c d"]) for _ in range(1 + k % 3)] + [None]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    fitted = StringIndexer(inputCol="v", outputCol="w", stringOrderType="frequencyDesc").fit(frame.na.drop())
    want = {r["i"]: r["w"] for r in fitted.transform(frame.na.drop()).collect()} | {len(values) - 1: None}
    assert {r["i"]: r["v_index"] for r in cleaning.string_index(frame, "v").collect()} == want
    assert [r["v_index"] for r in cleaning.string_index(frame.where("v IS NULL"), "v").collect()] == [None]


def test_index_of_very_many_values(spark):
    frame = spark.range(300_000).select(F.concat(F.lit("v"), F.lpad("id", 7, "0")).alias("v"))
    got = cleaning.string_index(frame, "v").where(F.col("v_index") != F.substring("v", 2, 7).cast("double"))
    assert got.count() == 0


def test_scoring_reads_only_published_models(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = spark.createDataFrame([(1.0,)], "x double")
    fit = lambda name: Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol=name)]).fit(rows)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        models.current_model(spark, path)
    models.publish_model(spark, fit("one"), path)
    fit("unpublished").save(f"{path}/versions/half")
    assert "one" in models.current_model(spark, path).transform(rows).columns
    models.publish_model(spark, fit("two"), path)
    assert "two" in models.current_model(spark, path).transform(rows).columns


def test_tokens_lower_each_character_by_itself(spark):
    frame = spark.createDataFrame([("ΟΔΟΣ x² ٣_a",)], "text string")
    assert frame.select(naive_bayes.tokens("text")).first()[0] == ["οδοσ", "x", "٣_a"]
