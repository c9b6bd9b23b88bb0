"""Landed feed parsers on hand-written documents, including broken ones.

All documents here are made up for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from stockyard.schemas import LANDED_FILES
from stockyard.sources import feeds, landed

T0 = dt.datetime(2026, 1, 5, 23, 0, 0)
T1 = dt.datetime(2026, 1, 6, 23, 0, 0)


def bar(close="20.5", **fields):
    """A day on which the price never moved, but for the ``fields`` given."""
    day = {"open": close, "high": close, "low": close, "close": close, "volume": "300"} | fields
    return json.dumps({f"{i}. {name}": value for i, (name, value) in enumerate(day.items(), 1)})


def prices_body(bars: dict) -> str:
    inner = ", ".join(f'"{d}": {b}' for d, b in bars.items())
    return f'{{"Meta Data": {{"1. Information": "Daily Prices"}}, "Time Series (Daily)": {{{inner}}}}}'


def landed_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_FILES)


@pytest.fixture()
def docs(spark):
    return landed_df(spark, [
        ("prices", "AAA/AAA_2026-01-05.json", T0, prices_body({"2026-01-02": bar(low="0.00005"), "2025-12-31": bar("19")})),
        ("prices", "BBB/BBB_2026-01-05.json", T0, prices_body({"2026-01-02": bar(), "2025-12-31": bar(open="N/A")})),
        ("prices", "CCC/CCC_2026-01-05.json", T0, '{"Time Series (Daily)": {}}'),
        ("prices", "DDD/DDD_2026-01-05.json", T0, '{"Note": "Call frequency exceeded"}'),
        ("prices", "EEE/EEE_2026-01-05.json", T0, '{"Time Series (Daily)": {"2026-01-02": {"1. op'),
        ("prices", "FFF/FFF_2026-01-05.json", T0, prices_body({"2026-01-02": bar(volume="1.5")})),
        ("profile", "AAA/AAA_metadata.json", T0, '{"Symbol": "AAA", "Name": "Old Name", "Sector": "TECHNOLOGY"}'),
        ("profile", "AAA/AAA_metadata.json", T1, '{"Symbol": "AAA", "Name": "New Name"}'),
        ("profile", "BBB/BBB_metadata.json", T0, '{"Information": "quota reached"}'),
        ("profile", "CCC/CCC_metadata.json", T0, '{"Note": "slow down"}'),
        ("profile", "DDD/DDD_metadata.json", T0, '{"Name": "No Symbol Inc"}'),
        ("profile", "EEE/EEE_metadata.json", T0, 'not json'),
        ("macro", "fred/FEDFUNDS_2026-01-05.json", T0,
         '{"observations": [{"date": "2020-01-01", "value": "5.33"}, {"date": "2020-02-01", "value": "."}]}'),
        ("macro", "fred/UNRATE_2026-01-05.json", T0,
         '{"observations": [{"date": "2020-01-01", "value": "abc"}]}'),
        ("news", "AAA/AAA_2026-01-05.json", T0,
         '{"articles": [{"title": "Good day", "publishedAt": "2026-01-04T23:30:00-05:00", "url": "u1", "source": {"name": "Wire"}},'
         ' {"title": "[Removed]", "publishedAt": "2026-01-04T10:00:00Z", "url": "u2"},'
         ' {"title": "", "publishedAt": "2026-01-04T10:00:00Z", "url": "u3"},'
         ' {"publishedAt": "2026-01-04T10:00:00Z", "url": "u4"},'
         ' {"title": "No date", "publishedAt": "", "url": "u5"},'
         ' {"title": "   ", "publishedAt": "2026-01-03T10:00:00Z", "url": "u6"}]}'),
    ])


def test_parse_prices_rows_and_quarantine(docs):
    parsed = feeds.parse_prices(docs)
    rows = sorted(parsed.rows.collect(), key=lambda r: r.date)
    assert [(r.symbol, r.date.isoformat(), r.close_price, r.volume) for r in rows] == [
        ("AAA", "2025-12-31", Decimal("19"), 300), ("AAA", "2026-01-02", Decimal("20.5"), 300)]
    assert rows[1].low == Decimal("0.0001")  # a fifth place is rounded
    bad = {r.path for r in parsed.quarantine.collect()}
    assert bad == {"BBB/BBB_2026-01-05.json", "FFF/FFF_2026-01-05.json"}


def test_classify_payloads(docs):
    got = {(r.feed, r.path): r.status for r in feeds.classify_payloads(docs).collect()}
    assert got[("prices", "AAA/AAA_2026-01-05.json")] == "ok"
    assert got[("prices", "CCC/CCC_2026-01-05.json")] == "empty"
    assert got[("prices", "DDD/DDD_2026-01-05.json")] == "throttled"
    assert got[("prices", "EEE/EEE_2026-01-05.json")] == "unreadable"
    assert got[("profile", "BBB/BBB_metadata.json")] == "quota"


def test_parse_profiles_latest_fetch_and_reasons(docs):
    parsed = feeds.parse_profiles(docs)
    rows = parsed.rows.collect()
    assert [(r.symbol, r.company_name, r.sector) for r in rows] == [("AAA", "New Name", "")]
    reasons = {r.path: r.reason for r in parsed.quarantine.collect()}
    assert reasons == {"BBB/BBB_metadata.json": "quota", "CCC/CCC_metadata.json": "throttled",
                       "DDD/DDD_metadata.json": "no_symbol", "EEE/EEE_metadata.json": "invalid"}


def test_parse_macro_series_drops_marker_and_quarantines_bad_values(docs):
    parsed = feeds.parse_macro_series(docs)
    assert [(r.series_id, r.date.isoformat(), r.value) for r in parsed.rows.collect()] == [
        ("FEDFUNDS", "2020-01-01", Decimal("5.330000"))]
    assert [r.path for r in parsed.quarantine.collect()] == ["fred/UNRATE_2026-01-05.json"]


def test_parse_news_keeps_usable_articles_with_written_date(docs):
    rows = sorted(feeds.parse_news(docs).collect(), key=lambda r: r.url)
    assert [(r.url, r.date.isoformat(), r.source) for r in rows] == [
        ("u1", "2026-01-04", "Wire"), ("u6", "2026-01-03", None)]
    reasons = {r.reason: r.articles for r in feeds.headline_counts(docs).collect()}
    assert reasons == {"kept": 2, "removed": 1, "empty_title": 1, "no_title": 1, "no_date": 1}


def test_quarter_and_iso_week_attributes(spark):
    from stockyard.functions.columns import calendar_columns
    df = spark.createDataFrame([(dt.date(2024, m, 15),) for m in (1, 4, 7, 10)] +
                               [(dt.date(2021, 1, 3),), (dt.date(2020, 12, 31),), (dt.date(2024, 1, 1),)],
                               "date date")
    got = {r.date: r for r in df.select("date", *calendar_columns("date")).collect()}
    assert [got[dt.date(2024, m, 15)].quarter for m in (1, 4, 7, 10)] == [1, 2, 3, 4]
    assert got[dt.date(2021, 1, 3)].week_of_year == 53
    assert got[dt.date(2020, 12, 31)].week_of_year == 53
    assert got[dt.date(2024, 1, 1)].day_of_week == 0


def test_latest_snapshots_ignores_filings_and_error_bodies(spark):
    df = landed_df(spark, [
        ("prices", "AAA/AAA_2026-01-05.json", T0, prices_body({"2026-01-05": bar()})),
        ("prices", "AAA/AAA_2026-01-06.json", T1, '{"Information": "quota"}'),
        ("filings", "AAA/AAA_fundamentals_2026-01-07.json", T1, '{"facts": {}}'),
        ("profile", "AAA/AAA_metadata.json", T0, '{"Symbol": "AAA"}'),
        ("prices", "BBB/BBB_2026-01-05.json", T0, '{"Note": "slow"}'),
    ])
    got = {r.symbol: r for r in landed.latest_snapshots(df).collect()}
    assert got["AAA"].price_path == "AAA/AAA_2026-01-05.json" and not got["AAA"].missing
    assert got["AAA"].profile_path == "AAA/AAA_metadata.json"
    assert got["BBB"].missing and got["BBB"].price_path is None


def test_raw_snapshots_keep_both_feeds_on_one_path(spark):
    df = landed_df(spark, [
        ("prices", "AAA/AAA_2026-01-05.json", T0, "{}"),
        ("news", "AAA/AAA_2026-01-05.json", T0, "{}"),
        ("prices", "AAA/AAA_2026-01-05.json", T0 + dt.timedelta(minutes=5), '{"later": 1}'),
        ("macro", "fred/T10Y2Y_2026-01-05.json", T0, "{}"),
    ])
    rows = landed.raw_snapshots(df).collect()
    assert len(rows) == 3
    assert {r.entity for r in rows} == {"AAA", "T10Y2Y"}
    assert [r.body for r in rows if r.feed == "prices"] == ['{"later": 1}']


def test_filing_concepts_are_a_parameter(spark):
    fact = '{"end": "2025-06-30", "val": 7, "form": "10-Q", "filed": "2025-08-01"}'
    body = f'{{"facts": {{"us-gaap": {{"Assets": {{"units": {{"USD": [{fact}]}}}}, "Goodwill": {{"units": {{"USD": [{fact}]}}}}}}}}}}'
    df = landed_df(spark, [("filings", "AAA/AAA_fundamentals_2026-01-05.json", T0, body)])
    assert [r.metric for r in feeds.parse_company_facts(df).rows.collect()] == ["total_assets"]
    assert [r.metric for r in feeds.parse_company_facts(df, {"Goodwill": "goodwill"}).rows.collect()] == ["goodwill"]


def test_profile_chosen_for_a_replay_is_the_usable_fetch(spark):
    path = "AAA/AAA_metadata.json"
    df = landed_df(spark, [("profile", path, T0, '{"Symbol": "AAA"}'), ("profile", path, T1, '{"Note": "slow"}')])
    assert [(r.profile_path, r.profile_fetched_at) for r in landed.newest_documents(df).collect()] == [(path, T0)]
