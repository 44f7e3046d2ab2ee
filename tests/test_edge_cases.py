"""Hand-built edge cases of the operators: small rows the tests build, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.functions.casting import lenient_cast
from vitrine.functions.numeric import ratio, round_half_even
from vitrine.functions.timeparse import iso_date_prefix, iso_timestamp, strict_iso_timestamp
from vitrine.operators import clickstream as E
from vitrine.operators import marts as M
from vitrine.operators import metrics as K
from vitrine.operators import quality as Q
from vitrine.operators import staging as S
from vitrine.operators.snapshots import latest_records


def test_iso_timestamps_to_utc_seconds(spark):
    rows = [
        ("2024-12-05T22:15:55.4320510+00:00", dt.datetime(2024, 12, 5, 22, 15, 55)),
        ("2025-02-07T01:41:05.242-03:00", dt.datetime(2025, 2, 7, 4, 41, 5)),
        ("2024-12-16 14:40:54", dt.datetime(2024, 12, 16, 14, 40, 54)),
        ("2026-01-01T00:00:00Z", dt.datetime(2026, 1, 1)),
        ("0000-00-00 00:00:00", None),
        ("pendente", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, expected timestamp")
    got = df.select("expected", iso_timestamp("s").alias("t")).collect()
    assert all(r["t"] == r["expected"] for r in got)


def test_strict_parse_fails_on_garbage(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("not a date",)], "s string")
    with pytest.raises(Exception):
        df.select(strict_iso_timestamp("s", "test")).collect()
    ok = spark.createDataFrame([("2024-01-01T00:00:00Z",), (None,)], "s string")
    assert ok.select(strict_iso_timestamp("s", "test").alias("t")).filter("t is null").count() == 1


def test_birth_dates_keep_pre_1970_and_reject_other_styles(spark):
    df = spark.createDataFrame([("1959-09-28",), ("2003-01-22T00:00:00.000Z",), ("22/01/2003",), ("",)], "s string")
    got = [r[0] for r in df.select(iso_date_prefix("s")).collect()]
    assert got == [dt.date(1959, 9, 28), dt.date(2003, 1, 22), None, None]


def test_half_even_rounding_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 32), (0, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(round_half_even(ratio("a", "b"))).collect()]
    assert got == [0.0312, None]


def test_lenient_cast_types_and_unknown_type(spark):
    df = spark.createDataFrame([("12", "x", "1e3", "2026-06-07"), ("+7", "", ".5", "07/06/2026")], "a string, b string, c string, d string")
    got = lenient_cast(df, {"a": "int", "b": "bigint", "c": "double", "d": "date"}).collect()
    assert [tuple(r) for r in got] == [(12, None, 1000.0, dt.date(2026, 6, 7)), (7, None, 0.5, None)]
    with pytest.raises(ValueError):
        lenient_cast(df, {"a": "varchar"})


def test_latest_record_wins_by_load_order(spark):
    df = spark.createDataFrame(
        [("k1", "old", 1, 1, 0), ("k1", "new", 2, 1, 0), ("k2", "only", 1, 1, 1), ("k2", "only", 1, 1, 1)],
        "id string, v string, load_id bigint, page int, position int",
    )
    got = sorted((r["id"], r["v"]) for r in latest_records(df, "id").collect())
    assert got == [("k1", "new"), ("k2", "only")]


def test_contacts_resolution(spark):
    # Made-up addresses for the test.
    rows = [
        ("c1", '[{"address":"a@x","isPrimary":false,"verified":true},{"address":"b@x","isPrimary":true,"verified":false}]', '[{"verified":true}]'),
        ("c2", '[{"address":"a@x","isPrimary":false,"verified":true},{"address":"b@x","isPrimary":false}]', "[]"),
        ("c3", "[]", None),
        ("c4", "not json", '[{"verified":false}]'),
        ("c5", '[{"address":"","isPrimary":true,"verified":true}]', None),
    ]
    df = spark.createDataFrame(rows, "identity_cdpid string, identity_emails string, identity_phones string")
    got = {r[0]: tuple(r[1:]) for r in S.resolve_contacts(df).collect()}
    assert got == {
        "c1": ("b@x", False, True),
        "c2": ("a@x", True, False),
        "c3": (None, False, False),
        "c4": (None, False, False),
        "c5": (None, True, False),
    }


def test_category_tree_levels(spark):
    children = '[{"id":10,"name":"g","children":[{"id":100,"name":"leaf","children":[{"id":1000,"name":"deep"}]},{"id":101}]}]'
    df = spark.createDataFrame([(1, "root", children), (2, "bare", None)], "id bigint, name string, children string")
    got = sorted(tuple(r) for r in S.stg_categories(df).collect())
    assert got == [(1, "root", None, 1), (2, "bare", None, 1), (10, "g", 1, 2), (100, "leaf", 10, 3), (101, "", 10, 3)]


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "orderid string, clientid string, authorizeddate string, statusdescription string, items string, "
        "coupon string, paymentnames string, saleschannel int, affiliateid string",
    )


def test_order_items_defaults_and_empty_lists(spark):
    orders = _orders(
        spark,
        [
            ("o1", "c", "2026-06-01T10:00:00Z", "Faturado", '[{"itemId":"s1","price":10.5},{"itemId":"s2","brand":"B","quantity":2,"price":1}]', None, "Pix", 1, ""),
            ("o2", "c", "2026-06-01T10:00:00Z", "Faturado", "[]", None, "Pix", 1, None),
            ("o3", "c", "2026-06-01T10:00:00Z", "Faturado", None, None, "Pix", 1, None),
            ("o4", "c", "2026-06-01T10:00:00Z", "Faturado", "{broken", None, "Pix", 1, None),
        ],
    )
    lines = M.order_lines(orders).collect()
    assert [(r["sku_id"], r["brand"], r["quantity"], r["line_amount"]) for r in lines] == [
        ("s1", "", 0, Decimal("0.0000")),
        ("s2", "B", 2, Decimal("2.0000")),
    ]
    assert all(r["affiliate_id"] is None for r in lines)


def test_top_one_ties_go_to_smallest_value(spark):
    ev = spark.createDataFrame(
        [("u", "b"), ("u", "a"), ("u", "b"), ("u", "a"), ("v", "Z"), ("v", "z ")], "user_pseudo_id string, device_category string"
    )
    got = sorted(tuple(r) for r in E.top_device(ev).collect())
    assert got == [("u", "a"), ("v", "Z")]


def test_sessions_are_distinct_by_id_alone(spark):
    def ev(user, sid, name):
        params = [] if sid is None else [("ga_session_id", (None, sid, None))]
        return ("f.json.gz", "20260607", "WEB", ("n", "cpc", "s"), user, name, params)

    rows = [ev("u1", "100", "page_view"), ev("u2", "100", "add_to_cart"), ev("u3", None, "purchase"), ev("u3", None, "purchase")]
    df = spark.createDataFrame(
        rows,
        "source_file string, event_date string, platform string, "
        "traffic_source struct<name:string,medium:string,source:string>, user_pseudo_id string, event_name string, "
        "event_params array<struct<key:string,value:struct<string_value:string,int_value:string,double_value:double>>>",
    )
    got = E.site_traffic(df).collect()
    assert [(r["sessions"], r["cart_sessions"], r["purchasing_sessions"], r["visitors"]) for r in got] == [(1, 1, 0, 3)]


def test_calendar_names(spark):
    days = spark.createDataFrame([(dt.date(2026, 6, 7),)], "order_date date")
    r = M.calendar(days).first()
    assert (r["day_of_month"], r["day_name"], r["month_name"], r["day_of_week"], r["is_weekend"]) == (7, "Sunday", "June", 7, True)


def test_repurchase_windows(spark):
    d = dt.date(2026, 1, 1)
    rows = [
        ("a", "1", d), ("a", "2", d),
        ("b", "3", d), ("b", "4", d + dt.timedelta(days=30)),
        ("c", "5", d), ("c", "6", d + dt.timedelta(days=31)),
        ("e", "7", d),
    ]
    orders = spark.createDataFrame(rows, "customer_id string, order_id string, order_date date").withColumn(
        "order_status_id", F.lit("Faturado")
    )
    got = [tuple(r) for r in K.repurchase_rate(orders).collect()]
    assert got == [(30, 0.5), (60, 0.75), (90, 0.75)]


def test_box_plot_quartiles_and_whiskers(spark):
    rows = [(f"c{i}", 1, 10, Decimal(v)) for i, v in enumerate([10, 20, 30, 40])]
    customers = spark.createDataFrame(rows, "customer_id string, total_orders bigint, recency_days int, net_revenue decimal(29,4)")
    r = K.revenue_boxplot(customers).first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["mean"]) == (20, 30, 40, 10, 40, 25)


def test_cohort_with_only_last_month(spark):
    orders = spark.createDataFrame(
        [("a", "1", dt.date(2026, 6, 3)), ("b", "2", dt.date(2026, 5, 3)), ("b", "3", dt.date(2026, 6, 9))],
        "customer_id string, order_id string, order_date date",
    ).withColumn("order_status_id", F.lit("Faturado"))
    segments = spark.createDataFrame([("a", "Champions"), ("b", "Loyal")], "customer_id string, segment_label string")
    got = {r["segment_label"]: r for r in K.cohort_retention(orders, segments).collect()}
    assert got["Champions"]["m0"] == 1.0 and got["Champions"]["m1"] is None
    assert got["Loyal"]["m1"] == 1.0 and got["Loyal"]["m2"] is None


def test_net_revenue_subtracts_live_refunds_only(spark):
    june = dt.date(2026, 6, 10)
    lines = spark.createDataFrame(
        [("live", "Faturado", june, Decimal(100)), ("dead", "Cancelado", june, Decimal(50))],
        "order_id string, order_status_id string, order_date date, line_amount decimal(38,4)",
    )
    snapshot = spark.createDataFrame(
        [("live", "2026-06-11T00:00:00Z", Decimal(10)), ("dead", "2026-06-11T00:00:00Z", Decimal(50))],
        "orderid string, refundedat string, refundvalue decimal(18,4)",
    )
    orders = lines.select("order_id", "order_status_id", "order_date")
    assert K.net_revenue_monthly(lines, snapshot, orders).first()["net_revenue"] == Decimal("90.0000")
    assert K.gmv_monthly(lines).first()["gmv"] == Decimal("150.0000")


def test_quality_rules_catch_planted_faults(spark):
    child = spark.createDataFrame([(None,), (None,), (1,), (1,), (9,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    rules = [Q.Rule("child", "k", "not_null"), Q.Rule("child", "k", "unique"), Q.Rule("child", "k", "relationships", "parent", "k")]
    got = {r["rule"]: r["failures"] for r in Q.quality_report({"child": child, "parent": parent}, rules).collect()}
    assert got == {"not_null": 2, "unique": 1, "relationships": 1}
    assert Q.relationship_violations(child, "k", parent, "k").collect()[0]["k"] == 9
    assert [tuple(r) for r in Q.unique_violations(child, "k").collect()] == [("1", 2)]


def test_age_ignores_birthday(spark):
    profiles = spark.createDataFrame(
        [("c1", "2000-12-31")],
        "identity_cdpid string, descriptive_birthdate string",
    )
    cols = [
        "identity_userpseudoid", "identity_firstname", "identity_lastname", "identity_documentid", "identity_documenttype",
        "descriptive_gender", "descriptive_languagepreference", "identity_emails", "identity_phones",
    ]
    for c in cols:
        profiles = profiles.withColumn(c, F.lit(None).cast("string"))
    for c in ["emailoptin", "smsoptin", "pushoptin", "whatsappoptin"]:
        profiles = profiles.withColumn(f"descriptive_communicationpreferences_{c}", F.lit(None).cast("boolean"))
    r = S.stg_profiles(profiles, dt.date(2026, 1, 1)).first()
    assert r["age"] == 26 and r["full_name"] is None


@pytest.mark.parametrize("accuracy", [50, 1000])
def test_exact_quantiles_match_brute_force_with_narrow_brackets(spark, accuracy):
    import random

    rng = random.Random(7)
    rows = []
    for band, size in (("a", 20000), ("b", 7), ("c", 1)):
        for _ in range(size):
            rows.append((band, 1, Decimal(rng.randint(0, 3000)) / 4))
    banded = spark.createDataFrame(rows, "band string, band_order int, v decimal(29,4)")
    got = {r["band"]: r for r in K.exact_quantiles(banded, accuracy=accuracy).collect()}
    for band in ("a", "b", "c"):
        values = sorted(v for b, _, v in rows if b == band)
        for name, p in K.QUARTILES:
            assert got[band][name] == values[int(len(values) * p)], (band, name)
