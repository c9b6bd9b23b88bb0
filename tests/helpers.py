import datetime as dt
from decimal import Decimal

from stockyard.schemas import NEWS_SENTIMENT, STOCK_PRICES


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def prices_df(spark, rows):
    """rows: (symbol, day offset, close, volume); other prices follow the close."""
    data = [(s, day(d), D(c), D(c), D(c), D(c), v) for s, d, c, v in rows]
    return spark.createDataFrame(data, STOCK_PRICES)


def news_df(spark, rows):
    """rows: (symbol, day offset, score); headlines and urls are made up for the test."""
    data = {"headline": "Made up", "source": "Nobody"}
    return spark.createDataFrame([tuple({**data, "symbol": s, "date": day(d), "sentiment_score": D(score), "url": f"u{n}"}[f]
                                        for f in NEWS_SENTIMENT.fieldNames()) for n, (s, d, score) in enumerate(rows)], NEWS_SENTIMENT)
