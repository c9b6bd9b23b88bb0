"""Physical plans: no Python in the hot path, filters and columns reach the scan,
windows share one exchange per symbol."""

import re

from stockyard import queries
from stockyard.sources import feeds
from stockyard.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_queries(spark, small_dir):
    for name in ["daily_performance", "sentiment_vs_returns", "score_sentiment", "parse_prices",
                 "macro_asof_correlation", "news_next_trading_day"]:
        text = plan_text(getattr(queries, name)(spark, small_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(queries.check_negative_volume(spark, small_dir))
    assert "LessThan(volume,0)" in text
    text = plan_text(queries.calendar_attributes(spark, small_dir))
    assert "ReadSchema: struct<date:date>" in text


def test_indicator_windows_share_one_symbol_exchange(spark, small_dir):
    text = plan_text(queries.sma(spark, small_dir))
    by_symbol = re.findall(r"hashpartitioning\(symbol#\d+, \d+\)", text)
    by_key = re.findall(r"hashpartitioning\(symbol#\d+, date#\d+, \d+\)", text)
    assert len(by_symbol) == 1 and not by_key
    assert len(re.findall(r"\bSort \[", text)) == 1


def test_news_and_bars_are_put_in_order_once(spark, small_dir):
    text = plan_text(queries.news_next_trading_day(spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(symbol#\d+, \d+\)", text)) == 1
    assert len(re.findall(r"\bSort \[", text)) == 1


def test_landed_documents_are_parsed_once(spark, small_dir):
    files = Tables(spark, small_dir).landed_files
    for rows in [feeds.parse_prices(files).rows, feeds.parse_profiles(files).rows, feeds.parse_company_facts(files).rows,
                 feeds.parse_macro_series(files).rows, feeds.parse_news(files)]:
        assert plan_text(rows).count("from_json(") == 1
