"""stockyard: market-data analytics on Spark.

Landed JSON feeds (daily price bars, company profiles, regulatory filings,
macro series and news) become typed tables through idempotent, incremental
loads; reports and marts (returns, moving averages, volatility, sector
summaries, fundamental ratios, macro context, headline sentiment against
returns) and data-quality checks are computed over all symbols at once with
DataFrame operations.
"""

__version__ = "0.1.0"
