"""Agent, country, genre and survey results on a few built rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators import store, survey


@pytest.fixture(scope="module")
def shop(spark):
    day = lambda text: dt.datetime.fromisoformat(text)
    staff = [(1, "Ann", "Lee", day("2019-12-31")), (2, "Bo", "Ray", day("2020-12-31")), (3, "No", "Sales", day("2019-01-01"))]
    customers = [(10, 1, "USA"), (11, 1, "Peru"), (12, 2, "USA"), (13, None, "USA"), (14, 1, "Chile")]
    invoices = [
        (100, 10, day("2020-01-05"), 10.05), (100, 10, day("2020-01-05"), 10.05), (101, 10, day("2020-02-01"), 0.10),
        (102, 11, day("2020-01-05"), 2.0), (103, 12, None, 1.25), (104, 13, day("2020-03-01"), 4.0),
    ]
    return (
        spark.createDataFrame(staff, "employee_id int, first_name string, last_name string, hire_date timestamp_ntz"),
        spark.createDataFrame(customers, "customer_id long, support_rep_id int, country string"),
        spark.createDataFrame(invoices, "invoice_id long, customer_id long, invoice_date timestamp_ntz, total double"),
    )


def test_agents(shop):
    hired = {"Ann Lee": dt.date(2019, 12, 31), "Bo Ray": dt.date(2020, 12, 31)}
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(store.agent_sales(*shop)) == [(1, "Ann Lee", hired["Ann Lee"], 12.2), (2, "Bo Ray", hired["Bo Ray"], 1.3)]
    assert rows(store.agent_last_sale(*shop)) == [(1, "Ann Lee", dt.date(2020, 2, 1), 12.15), (2, "Bo Ray", None, 1.25)]
    assert [tuple(r)[1:] for r in store.agent_daily_sales(*shop).collect()] == [
        ("Ann Lee", hired["Ann Lee"], dt.date(2020, 1, 5), 12.05), ("Ann Lee", hired["Ann Lee"], dt.date(2020, 2, 1), 0.1),
    ]
    assert store.agent_daily_sales(*shop, n=1).count() == 1
    assert rows(store.agent_sales_per_month(*shop)) == [(1, "Ann Lee", 12, 1.01), (2, "Bo Ray", 0, None)]


def test_countries(shop):
    _, customers, invoices = shop
    assert store.country_sales_total(customers, invoices).first()["tot_sum"] == 15.4
    got = {r["country"]: tuple(r)[1:] for r in store.country_metrics(customers, invoices).collect()}
    assert got == {"USA": (3, 15.4, 5.1, 4, 3.9), "Peru": (1, 2.0, 2.0, 1, 2.0)}


def test_genres(spark, shop):
    _, customers, invoices = shop
    tracks = spark.createDataFrame([(1, 1, "Rock"), (2, 2, "Jazz"), (3, None, "None")], "track_id long, genre_id int, genre_name string")
    lines = [(1, 100, 1, 0.99), (1, 100, 1, 0.99), (2, 101, 1, 0.99), (3, 103, 2, 3.5), (4, 102, 1, 9.0), (5, 104, 3, 5.0), (6, 104, 9, 5.0)]
    sold = store.genre_sales(customers, invoices, spark.createDataFrame(lines, "invoice_line_id long, invoice_id long, track_id long, unit_price double"), tracks)
    assert {tuple(r) for r in store.genre_sales_share(sold).collect()} == {("Rock", 1, "25%"), ("Jazz", 3, "75%")}


def test_spending_per_market(spark):
    answers = [("India", 0.0, 100.0, "a"), ("India", 4.0, 100.0, "a"), ("India", None, 1.0, "a"), ("India", 1.0, 1.0, None), ("Peru", 1.0, 1.0, "a"), (None, 1.0, 1.0, "a")]
    frame = spark.createDataFrame(answers, "country_live string, months_programming double, money_for_learning double, job_role_interest string")
    assert sorted(map(tuple, survey.spend_per_month(frame).collect())) == [("India", 25.0), ("India", 100.0)]

    spend = spark.createDataFrame([("India", v) for v in (0.0, 30.0, 40.0, 100.0, 190.0, 500.0)] + [("Canada", 21.0), ("Canada", 20.0)], "country string, spent double")
    assert sorted(map(tuple, survey.market_ranking(spend).collect())) == [("Canada", 21.0, 21, 1), ("India", 70.0, 90, 4)]
    zero = {r["country"]: tuple(r)[1:] for r in survey.zero_sensitivity(spend).collect()}
    assert zero["India"] == (6, 5, pytest.approx(860 / 6), 172.0, 70.0, 100.0) and zero["Canada"] == (2, 2, 20.5, 20.5, 20.5, 20.5)


def test_spread_within_groups(spark):
    values = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("b", 5.0)], "country string, spent double")
    described = {r["country"]: tuple(r)[1:] for r in survey.describe_by_group(values.where("spent < 100")).collect()}
    assert described["a"] == (4, 2.5, pytest.approx((5 / 3) ** 0.5), 1.0, 1.75, 2.5, 3.25, 4.0)
    assert described["b"] == (1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0)
    boxes = {tuple(r) for r in survey.boxplot_stats(values).collect()}
    assert boxes == {("a", 2.0, 3.0, 4.0, 1.0, 4.0, 1), ("b", 5.0, 5.0, 5.0, 5.0, 5.0, 0)}


def test_role_mentions(spark):
    frame = spark.createDataFrame([("x", "a, b,, a "), ("y", None), ("z", "c")], "respondent_id string, job_role_interest string")
    mentions = survey.role_mentions(frame)
    assert sorted(map(tuple, mentions.collect())) == [("x", 0, "a"), ("x", 1, "b"), ("x", 3, "a"), ("z", 0, "c")]
    assert {tuple(r) for r in survey.lump_rare(mentions, n=1).collect()} == {("a", 2), ("Others", 2)}
    assert {tuple(r) for r in survey.value_counts(mentions, "role").collect()} == {("a", 2, 50.0), ("b", 1, 25.0), ("c", 1, 25.0)}
