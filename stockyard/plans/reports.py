"""Named SQL reports over the staging views, with parameters, exported as CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from stockyard.plans.jobs import staging_views
from stockyard.plans.store import TableStore
from stockyard.sources.sinks import export_csv

# Bars, volume and headlines of each traded symbol between two days, both included.
MARKET_ACTIVITY = """
SELECT symbol, bars, total_volume, coalesce(headlines, 0) AS headlines
FROM (SELECT symbol, count(*) AS bars, sum(volume) AS total_volume FROM stg_stock_prices
      WHERE date BETWEEN :start_date AND :end_date GROUP BY symbol)
LEFT JOIN (SELECT symbol, count(*) AS headlines FROM stg_news_sentiment
           WHERE date BETWEEN :start_date AND :end_date GROUP BY symbol) USING (symbol)
ORDER BY symbol"""

REPORTS = {"market_activity": MARKET_ACTIVITY}
PERIOD = {"start_date": dt.date(2025, 1, 1), "end_date": dt.date(2025, 12, 31)}


def run_reports(store: TableStore, folder: str, reports: dict[str, str] = REPORTS, values: dict | None = None) -> dict[str, DataFrame]:
    """Run each named SQL text, write it below the new ``folder`` as CSV, and return the results by name.

    Texts see the staging views by name and take ``values`` where they say ``:name``; Spark binds
    these as typed literals, so a value is never read as SQL.  Rows are written in the order that
    the text asks for.
    """
    for name, view in staging_views(store).items():
        view.createOrReplaceTempView(name)
    results = {name: store.spark.sql(text, args=PERIOD if values is None else values) for name, text in reports.items()}
    for name, result in results.items():
        export_csv(result, f"{folder}/{name}", [])
    return results
