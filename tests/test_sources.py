"""Readers of landed API pages and record flattening."""

from __future__ import annotations

import json
import os

import pytest

from vitrine.sources.api_pages import flatten_records, incomplete_loads, read_nested_pages, read_pages
from vitrine.sources.schemas import PROFILE_RECORD


def test_flatten_nested_records(spark):
    df = spark.createDataFrame(
        [(("c1", "u1", [("a@x", True)]), ("pt-BR",))],
        "identity struct<cdpId:string,userPseudoId:string,emails:array<struct<address:string,isPrimary:boolean>>>, "
        "descriptive struct<languagePreference:string>",
    )
    flat = flatten_records(df)
    assert flat.columns == ["identity_cdpid", "identity_userpseudoid", "identity_emails", "descriptive_languagepreference"]
    row = flat.first()
    assert row["identity_cdpid"] == "c1"
    assert json.loads(row["identity_emails"]) == [{"address": "a@x", "isPrimary": True}]


def _write_page(root, load_id, page, body):
    folder = os.path.join(root, f"load_id={load_id}", f"page={page}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "body.json"), "w", encoding="utf-8") as out:
        out.write(body)


def test_bare_array_pages_keep_page_and_position(spark, scratch):
    root = os.path.join(scratch, "affiliate-pages")
    _write_page(root, 3, 1, json.dumps([{"Id": "A1", "Name": "One", "Comission": 0.1}, {"id": "A2", "name": None}]))
    _write_page(root, 4, 1, json.dumps([{"id": "A1", "name": "One again", "comission": 0.2}]))
    rows = read_pages(spark, root, "affiliates", [("id", "string"), ("name", "string"), ("comission", "double")]).collect()
    got = sorted((r["load_id"], r["page"], r["position"], r["id"], r["name"], r["comission"]) for r in rows)
    assert got == [(3, 1, 0, "A1", "One", 0.1), (3, 1, 1, "A2", None, None), (4, 1, 0, "A1", "One again", 0.2)]


def test_malformed_page_fails(spark, scratch):
    root = os.path.join(scratch, "broken-pages")
    _write_page(root, 1, 1, '{"orders": [{"orderId": "1"}], "pagination": {"hasNextPage": false}}')
    _write_page(root, 1, 2, '{"orders": [{"orderId": "2"')  # made-up truncated body for the test
    with pytest.raises(Exception):
        read_pages(spark, root, "orders", [("orderid", "string")]).collect()


def _gzip_lines(path, lines):
    import gzip

    with gzip.open(path, "wt", encoding="utf-8") as out:
        for line in lines:
            out.write(line + "\n")


def test_clickstream_files_blank_lines_and_failures(spark, scratch):
    from pyspark.sql import functions as F

    from vitrine.sources.ga4_files import files_after_watermark, read_ga4_files

    good = os.path.join(scratch, "ga4-good")
    os.makedirs(good, exist_ok=True)
    event = json.dumps({"event_date": "20260101", "event_name": "page_view", "event_params": []})
    _gzip_lines(os.path.join(good, "events_20260101.json.gz"), [event, "", event])
    rows = read_ga4_files(spark, f"{good}/events_*.json.gz").collect()
    assert [r["source_file"] for r in rows] == ["events_20260101.json.gz"] * 2

    bad = os.path.join(scratch, "ga4-bad")
    os.makedirs(bad, exist_ok=True)
    _gzip_lines(os.path.join(bad, "events_20260102.json.gz"), [event, '{"event_date": "2026'])  # made-up broken line
    with pytest.raises(Exception):
        read_ga4_files(spark, f"{bad}/events_*.json.gz").collect()
    with pytest.raises(Exception):
        read_ga4_files(spark, f"{scratch}/nothing-here/events_*.json.gz").collect()

    undated = spark.createDataFrame([("events_latest.json.gz",)], "source_file string")
    with pytest.raises(Exception):
        files_after_watermark(undated, None).collect()
    dated = spark.createDataFrame([("events_20251231.json.gz",), ("events_20260102.json.gz",)], "source_file string")
    kept = files_after_watermark(dated, "20260101").select(F.col("file_date")).collect()
    assert [r[0] for r in kept] == ["20260102"]


def test_nested_pages_and_missing_pages(spark, scratch):
    root = os.path.join(scratch, "profile-pages")
    # Made-up profiles for the test.
    one = {"identity": {"cdpId": "c1", "emails": [{"address": "a@x"}]}, "descriptive": None, "position": 7}
    two = {"identity": {"cdpId": ""}, "descriptive": {"communicationPreferences": {"smsOptIn": True}}}
    _write_page(root, 1, 1, json.dumps({"profiles": [one, two], "pagination": {"hasNextPage": False}}))
    _write_page(root, 2, 1, json.dumps({"profiles": [], "pagination": {"hasNextPage": True}}))
    _write_page(root, 3, 1, json.dumps({"profiles": [], "pagination": {"hasNextPage": True}}))
    _write_page(root, 3, 3, json.dumps({"profiles": [], "pagination": {"hasNextPage": False}}))
    rows = sorted(read_nested_pages(spark, root, "profiles", PROFILE_RECORD).collect(), key=lambda r: r["position"])
    assert [(r["identity_cdpid"], r["position"]) for r in rows] == [("", 1), ("c1", 7)]
    assert rows[0]["descriptive_communicationpreferences_smsoptin"] is True
    assert json.loads(rows[1]["identity_emails"]) == [{"address": "a@x"}]
    assert rows[1]["descriptive_gender"] is None
    assert sorted(r["load_id"] for r in incomplete_loads(spark, root).collect()) == [2, 3]
    _write_page(root, 4, 1, json.dumps({"error": "too many requests"}))
    with pytest.raises(Exception, match="no records of profiles"):
        read_nested_pages(spark, root, "profiles", PROFILE_RECORD).collect()
