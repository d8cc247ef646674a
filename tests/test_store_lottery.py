"""Store analyses and lottery overlaps against brute-force versions on built rows."""

from __future__ import annotations

import itertools
import random

from quarry.operators import lottery, store


def test_invoice_album_flags(spark):
    tracks = spark.createDataFrame(
        [(1, 10, "A (2001)"), (2, 10, "A (2001)"), (3, 20, "B (1999)"), (4, 30, "C")],
        "track_id long, album_id long, album_title string",
    )
    lines = spark.createDataFrame(
        [
            (1, 100, 1), (2, 100, 2), (3, 100, 3),  # whole album 10 plus an extra track
            (4, 101, 1),  # album 10 with a track missing
            (5, 102, 3), (6, 102, 3),  # one-track album, line repeated
            (7, 103, 99),  # unknown track: invoice has no row
        ],
        "invoice_line_id long, invoice_id long, track_id long",
    )
    got = {r["invoice_id"]: (r["album_id"], r["album_purchase"]) for r in store.invoice_album_flags(lines, tracks).collect()}
    assert got == {100: (10, "yes"), 101: (10, "no"), 102: (20, "yes")}
    share = {r["album_purchase"]: r["share"] for r in store.album_purchase_share(store.invoice_album_flags(lines, tracks)).collect()}
    assert share == {"yes": "66.67%", "no": "33.33%"}


def test_album_title_year(spark):
    tracks = spark.createDataFrame(
        [(1, "Night Songs (2015)"), (2, "Short"), (3, "Ünïcødé (1999)"), (4, "Bad (19x9)")],
        "album_id long, album_title string",
    )
    got = {r["album_id"]: (r["title"], r["year"]) for r in store.album_title_year(tracks).collect()}
    assert got == {1: ("Night Songs", 2015), 2: ("", None), 3: ("Ünïcødé", 1999), 4: ("Bad", None)}


def test_card_number_mask(spark):
    # made-up card numbers of several lengths
    df = spark.createDataFrame(
        [(1, "1234567890123456"), (2, "123456"), (3, "123"), (4, ""), (5, None)], "customer_id long, card_number string"
    )
    got = {r["customer_id"]: r["masked"] for r in store.card_number_mask(df).collect()}
    assert got == {1: "1234XXXXXXXX3456", 2: "1234XXXXXXXX56", 3: "123XXXXXXXX", 4: "XXXXXXXX", 5: None}


def test_country_regroup_others_last(spark):
    metrics = spark.createDataFrame(
        [("USA", 5, 10.0, 0.0, 7, 0.0), ("Chile", 1, 2.5, 0.0, 1, 0.0), ("Peru", 1, 1.0, 0.0, 2, 0.0),
         (None, 3, 3.0, 0.0, 3, 0.0)],
        "country string, num_of_customers long, total_sales double, sales_per_customer double, "
        "num_of_orders long, avg_order_sum double",
    )
    got = store.country_others_regroup(metrics, 2).orderBy("position").collect()
    assert [r["country"] for r in got] == ["USA", None, "Others"]
    others = got[-1]
    assert (others["num_of_customers"], others["total_sales"], others["sales_per_customer"]) == (2, 3.5, 1.8)


def test_overlap_counts_match_brute_force(spark):
    rnd = random.Random(3)
    draws = []
    for i in range(60):
        nums = sorted(rnd.sample(range(1, 13), 6))  # a small pool makes big overlaps common
        draws.append((i, nums))
    draws.append((60, draws[0][1]))  # a repeated set
    sets = spark.createDataFrame(draws, "draw_number long, numbers array<int>")
    got = {r["m"]: r["observed_pairs"] for r in lottery.overlap_counts(sets).collect()}
    want = {m: 0 for m in range(7)}
    for (_, a), (_, b) in itertools.combinations(draws, 2):
        want[len(set(a) & set(b))] += 1
    assert got == want
    repeats = {r["draw_number"]: r["n_matching"] for r in lottery.set_repeats(sets).collect()}
    assert repeats[0] == 2 and repeats[60] == 2 and min(repeats.values()) >= 1


def test_expected_odds_add_up():
    odds = lottery.expected_odds()
    assert abs(sum(r[1] for r in odds) - 100.0) < 1e-9
    assert odds[6][3] == 13983816 and odds[0][2] == 100.0
