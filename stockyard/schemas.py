"""Declared schemas for every stored table and landed feed payload.

Nothing is inferred: tables are read with these schemas and JSON bodies are
parsed with explicit ``from_json`` types.  Numbers inside payloads are read
as text and cast afterwards so that malformed values surface instead of
silently becoming null.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)

PRICE = DecimalType(12, 4)
FACT_VALUE = DecimalType(20, 4)
MACRO_VALUE = DecimalType(12, 6)
SCORE = DecimalType(5, 4)

STOCK_PRICES = StructType([
    StructField("symbol", StringType()),
    StructField("date", DateType()),
    StructField("open_price", PRICE),
    StructField("high", PRICE),
    StructField("low", PRICE),
    StructField("close_price", PRICE),
    StructField("volume", LongType()),
])
PRICE_COLUMNS = [f.name for f in STOCK_PRICES.fields]

DIM_METADATA = StructType([
    StructField("symbol", StringType()),
    StructField("company_name", StringType()),
    StructField("sector", StringType()),
])

DIM_DATE = StructType([
    StructField("date", DateType()),
    StructField("day", IntegerType()),
    StructField("month", IntegerType()),
    StructField("year", IntegerType()),
    StructField("quarter", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("week_of_year", IntegerType()),
])

FUNDAMENTALS = StructType([
    StructField("symbol", StringType()),
    StructField("period_end_date", DateType()),
    StructField("form_type", StringType()),
    StructField("metric", StringType()),
    StructField("value", FACT_VALUE),
    StructField("unit", StringType()),
    StructField("filed_date", DateType()),
])
FUNDAMENTAL_COLUMNS = [f.name for f in FUNDAMENTALS.fields]

MACROS = StructType([
    StructField("series_id", StringType()),
    StructField("date", DateType()),
    StructField("value", MACRO_VALUE),
])
MACRO_COLUMNS = [f.name for f in MACROS.fields]

NEWS_SENTIMENT = StructType([
    StructField("symbol", StringType()),
    StructField("date", DateType()),
    StructField("headline", StringType()),
    StructField("sentiment_score", SCORE),
    StructField("source", StringType()),
    StructField("url", StringType()),
])
NEWS_COLUMNS = [f.name for f in NEWS_SENTIMENT.fields]

LANDED_FILES = StructType([
    StructField("feed", StringType()),
    StructField("path", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

TICKER_DIRECTORY = StructType([
    StructField("entry_index", LongType()),
    StructField("ticker", StringType()),
    StructField("cik_str", LongType()),
    StructField("title", StringType()),
])

LEXICON = StructType([
    StructField("token", StringType()),
    StructField("valence", DoubleType()),
])

LANDED_BARS = StructType(STOCK_PRICES.fields + [
    StructField("fetched_at", TimestampType()),
    StructField("path", StringType()),
])

QUARANTINE = StructType([
    StructField("feed", StringType()),
    StructField("path", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("reason", StringType()),
])

TOUCHED_SYMBOLS = StructType([
    StructField("symbol", StringType()),
    StructField("profile", BooleanType()),
    StructField("since", DateType()),
])
PRICE_MARKS = StructType([
    StructField("symbol", StringType()),
    StructField("max_date", DateType()),
])

TABLE_SCHEMAS = {
    "stock_prices": STOCK_PRICES,
    "dim_metadata": DIM_METADATA,
    "dim_date": DIM_DATE,
    "fundamentals": FUNDAMENTALS,
    "macros": MACROS,
    "news_sentiment": NEWS_SENTIMENT,
    "landed_files": LANDED_FILES,
    "ticker_directory": TICKER_DIRECTORY,
    "lexicon": LEXICON,
    "landed_bars": LANDED_BARS,
    "quarantine": QUARANTINE,
    "price_marks": PRICE_MARKS,
    "touched_symbols": TOUCHED_SYMBOLS,
}

# Intended keys of the loaded tables (not enforced by the storage layer).
TABLE_KEYS = {
    "stock_prices": ["symbol", "date"],
    "dim_metadata": ["symbol"],
    "dim_date": ["date"],
    "fundamentals": ["symbol", "period_end_date", "metric"],
    "macros": ["series_id", "date"],
    "news_sentiment": ["symbol", "url"],
}

# ---- landed payloads (all numbers as text) --------------------------------

BAR_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
PRICE_PAYLOAD = StructType([
    StructField("Time Series (Daily)", MapType(StringType(), StructType(
        [StructField(name, StringType()) for name in BAR_FIELDS]))),
])

PROFILE_PAYLOAD = StructType([
    StructField("Symbol", StringType()),
    StructField("Name", StringType()),
    StructField("Sector", StringType()),
])

MACRO_PAYLOAD = StructType([
    StructField("observations", ArrayType(StructType([
        StructField("date", StringType()),
        StructField("value", StringType()),
    ]))),
])

FILING_FACT = StructType([
    StructField("start", StringType()),
    StructField("end", StringType()),
    StructField("val", StringType()),
    StructField("form", StringType()),
    StructField("filed", StringType()),
])
FILINGS_PAYLOAD = StructType([
    StructField("facts", StructType([
        StructField("us-gaap", MapType(StringType(), StructType([
            StructField("units", MapType(StringType(), ArrayType(FILING_FACT))),
        ]))),
    ])),
])

NEWS_PAYLOAD = StructType([
    StructField("articles", ArrayType(StructType([
        StructField("title", StringType()),
        StructField("publishedAt", StringType()),
        StructField("url", StringType()),
        StructField("source", StructType([StructField("name", StringType())])),
    ]))),
])
