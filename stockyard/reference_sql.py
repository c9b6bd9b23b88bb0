"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is one SELECT over the stored tables registered as views under
their own names; the tests compare the Spark query with it.  Exact decimal
ratios are written with scaled integers so both engines round identically:
round(a / b - 1, s) for prices a, b with four places is
sign(a - b) * sign(b) * ((2 |a - b| 10^s + |b|) // (2 |b|)) / 10^s over
HUGEINT counts of 0.0001.
"""


def _ratio_change(a: str, b: str, scale: int, in_scale: int = 4) -> str:
    """SQL for round(a / b - 1, scale), exact, half away from zero; null on b = 0."""
    ia = f"CAST(round({a} * {10 ** in_scale}) AS HUGEINT)"
    ib = f"CAST(round({b} * {10 ** in_scale}) AS HUGEINT)"
    q = (f"(sign({ia} - {ib}) * sign({ib}) * ((2 * abs({ia} - {ib}) * {10 ** scale} + abs({ib}))"
         f" // (2 * abs({ib}))))")
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN {b} <> 0 THEN CAST(CAST({q} AS DECIMAL(18,0)) * "
            f"CAST('{unit}' AS DECIMAL(18,{scale})) AS DECIMAL(20,{scale})) END")


def _ratio(a: str, b: str, scale: int, in_scale: int = 4) -> str:
    """SQL for round(a / b, scale), exact, half away from zero; null on b = 0."""
    ia = f"CAST(round({a} * {10 ** in_scale}) AS HUGEINT)"
    ib = f"CAST(round({b} * {10 ** in_scale}) AS HUGEINT)"
    q = (f"(sign({ia}) * sign({ib}) * ((2 * abs({ia}) * {10 ** scale} + abs({ib}))"
         f" // (2 * abs({ib}))))")
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN {b} <> 0 THEN CAST(CAST({q} AS DECIMAL(18,0)) * "
            f"CAST('{unit}' AS DECIMAL(18,{scale})) AS DECIMAL(20,{scale})) END")


def _title_case(s: str) -> str:
    """Lower-case, then upper-case each letter at the start or after a character
    other than a-z or 0-9."""
    low = f"lower({s})"
    return (f"CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({low}) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches("
            f"substr({low}, i - 1, 1), '[a-z0-9]') THEN upper(substr({low}, i, 1)) "
            f"ELSE substr({low}, i, 1) END), '') END")


BARS = """bars AS (
  SELECT symbol, date, open_price, high, low, close_price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST,
      close_price DESC NULLS LAST, open_price DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST) AS rn
    FROM stock_prices) WHERE rn = 1)"""

PROFILES = f"""profiles AS (
  SELECT symbol, company_name, {_title_case('sector')} AS sector FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY company_name ASC NULLS LAST,
      sector ASC NULLS LAST) AS rn FROM dim_metadata) WHERE rn = 1)"""

ENRICHED = f"""{BARS},
{PROFILES},
windowed AS (
  SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
    first_value(close_price) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_close FROM bars),
enriched AS (
  SELECT w.symbol, w.date, open_price, high, low, close_price, volume, p.company_name, p.sector,
    CAST(day(w.date) AS INTEGER) AS day, CAST(month(w.date) AS INTEGER) AS month,
    CAST(year(w.date) AS INTEGER) AS year, CAST(quarter(w.date) AS INTEGER) AS quarter,
    CAST(isodow(w.date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(w.date) AS INTEGER) AS week_of_year,
    {_ratio_change('close_price', 'prev_close', 6)} AS daily_return, first_close
  FROM windowed w LEFT JOIN profiles p ON w.symbol = p.symbol)"""

DAILY_RETURNS_SQL = f"""WITH {BARS},
prev AS (SELECT symbol, date, close_price,
  lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM bars)
SELECT symbol, date, close_price, prev_close,
  {_ratio_change('close_price', 'prev_close', 4)} AS daily_return FROM prev"""

SMA_SQL = f"""WITH {BARS}
SELECT symbol, date, close_price,
  CASE WHEN count(close_price) OVER w5 > 0 THEN CAST(sum(close_price) OVER w5 AS DOUBLE)
    / count(close_price) OVER w5 END AS sma5,
  CASE WHEN count(close_price) OVER w20 > 0 THEN CAST(sum(close_price) OVER w20 AS DOUBLE)
    / count(close_price) OVER w20 END AS sma20
FROM bars
WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

CUMULATIVE_RETURN_SQL = f"""WITH {BARS},
f AS (SELECT symbol, date, close_price, first_value(close_price) OVER (PARTITION BY symbol
  ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_close FROM bars)
SELECT symbol, date, close_price, first_close,
  {_ratio_change('close_price', 'first_close', 4)} AS cumulative_return FROM f"""

PRICES_ENRICHED_SQL = f"""WITH {ENRICHED}
SELECT * FROM enriched"""

CALENDAR_ATTRIBUTES_SQL = """SELECT date, CAST(day(date) AS INTEGER) AS day,
  CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
  CAST(quarter(date) AS INTEGER) AS quarter, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
  CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM (SELECT DISTINCT date FROM stock_prices)"""

SECTOR_VOLUME_SUMMARY_SQL = f"""WITH {ENRICHED}
SELECT sector, date, CAST(sum(volume) AS BIGINT) AS total_volume,
  CASE WHEN count(daily_return) > 0 THEN CAST(sum(daily_return) AS DOUBLE) / count(daily_return)
  END AS avg_daily_return
FROM enriched GROUP BY sector, date"""

HIGH_WATER_MARKS_SQL = """SELECT symbol, max(date) AS max_date, count(*) AS rows
FROM stock_prices GROUP BY symbol"""

_METRIC_COLS = ",\n  ".join(
    f"max(CASE WHEN metric = '{m}' THEN value END) AS {m}"
    for m in ["revenue", "net_income", "eps_diluted", "long_term_debt", "total_assets"])

FILINGS_WIDE_SQL = f"""SELECT symbol, period_end_date, form_type,
  {_METRIC_COLS},
  count(DISTINCT CASE WHEN metric IN ('revenue', 'net_income', 'eps_diluted', 'long_term_debt',
    'total_assets') THEN metric END) AS metrics
FROM fundamentals GROUP BY symbol, period_end_date, form_type"""

FUNDAMENTAL_METRICS_SQL = f"""WITH wide AS (
  SELECT symbol, period_end_date, form_type, {_METRIC_COLS}
  FROM fundamentals GROUP BY symbol, period_end_date, form_type),
raw_profiles AS (
  SELECT symbol, company_name, sector FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY company_name ASC NULLS LAST,
      sector ASC NULLS LAST) AS rn FROM dim_metadata) WHERE rn = 1),
lagged AS (SELECT *, lag(revenue) OVER (PARTITION BY symbol, form_type ORDER BY period_end_date)
  AS prev_revenue FROM wide)
SELECT l.symbol, period_end_date, form_type, revenue, net_income, eps_diluted, long_term_debt,
  total_assets, p.company_name, p.sector,
  {_ratio_change('revenue', 'prev_revenue', 4)} AS revenue_yoy_growth,
  {_ratio('long_term_debt', 'total_assets', 4)} AS debt_to_assets
FROM lagged l LEFT JOIN raw_profiles p ON l.symbol = p.symbol"""

_MACRO_COLS = ",\n  ".join(
    f"max(CASE WHEN series_id = '{s}' THEN value END) AS {c}"
    for s, c in [("FEDFUNDS", "fed_funds_rate"), ("CPIAUCSL", "cpi"),
                 ("T10Y2Y", "yield_curve_spread"), ("UNRATE", "unemployment_rate")])

MACRO_DAILY_WIDE_SQL = f"""SELECT date,
  {_MACRO_COLS}
FROM macros GROUP BY date"""

MACRO_STOCK_CONTEXT_SQL = f"""WITH {ENRICHED},
wide AS (SELECT date, {_MACRO_COLS} FROM macros GROUP BY date)
SELECT e.symbol, e.date, e.sector, e.daily_return, e.close_price, w.fed_funds_rate, w.cpi,
  w.yield_curve_spread, w.unemployment_rate
FROM enriched e LEFT JOIN wide w ON e.date = w.date"""

SENTIMENT_VS_RETURNS_SQL = f"""WITH {ENRICHED},
perf AS (SELECT symbol, date, sector, daily_return, close_price,
  lead(daily_return) OVER (PARTITION BY symbol ORDER BY date) AS next_day_return FROM enriched),
daily AS (SELECT symbol, date, count(*) AS headline_count, sum(sentiment_score) AS score_sum
  FROM news_sentiment GROUP BY symbol, date)
SELECT d.symbol, d.date, CAST(d.score_sum AS DOUBLE) / d.headline_count AS avg_sentiment_score,
  d.headline_count, p.sector, p.daily_return, p.close_price, p.next_day_return
FROM daily d LEFT JOIN perf p ON d.symbol = p.symbol AND d.date = p.date"""

NEWS_NEXT_TRADING_DAY_SQL = f"""WITH {BARS},
rets AS (SELECT symbol, date, {_ratio_change('close_price', 'prev_close', 6)} AS ret FROM (
  SELECT symbol, date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY date)
    AS prev_close FROM bars)),
rets2 AS (SELECT *, lead(ret) OVER (PARTITION BY symbol ORDER BY date) AS next_ret FROM rets),
assigned AS (
  SELECT n.symbol, n.sentiment_score,
    (SELECT min(b.date) FROM bars b WHERE b.symbol = n.symbol AND b.date >= n.date) AS trade_date
  FROM news_sentiment n)
SELECT a.symbol, a.trade_date, count(*) AS headline_count,
  CAST(sum(a.sentiment_score) AS DOUBLE) / count(*) AS avg_sentiment_score,
  any_value(r.ret) AS same_day_return, any_value(r.next_ret) AS next_day_return
FROM assigned a JOIN rets2 r ON a.symbol = r.symbol AND a.trade_date = r.date
GROUP BY a.symbol, a.trade_date"""

LATEST_FILINGS_SQL = """SELECT symbol, period_end_date, metric, form_type, value, unit, filed_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, period_end_date, metric ORDER BY
    filed_date DESC NULLS LAST, unit DESC NULLS LAST, form_type DESC NULLS LAST,
    value DESC NULLS LAST) AS rn FROM fundamentals) WHERE rn = 1"""

RESOLVE_CIK_SQL = """WITH winners AS (
  SELECT upper(ticker) AS u, arg_min(entry_index, entry_index) AS entry_index,
    arg_min(cik_str, entry_index) AS cik_str FROM ticker_directory GROUP BY upper(ticker)),
symbols AS (SELECT DISTINCT symbol FROM stock_prices)
SELECT s.symbol, CASE WHEN w.u IS NOT NULL THEN lpad(CAST(w.cik_str AS VARCHAR), 10, '0') END AS cik,
  w.entry_index, w.u IS NOT NULL AS resolved
FROM symbols s LEFT JOIN winners w ON upper(s.symbol) = w.u"""

CHECK_NEGATIVE_PRICES_SQL = """SELECT * FROM stock_prices
WHERE coalesce(open_price < 0 OR high < 0 OR low < 0 OR close_price < 0, false)"""

CHECK_NEGATIVE_VOLUME_SQL = """SELECT * FROM stock_prices WHERE volume < 0"""

CHECK_HIGH_LOW_SQL = """SELECT * FROM stock_prices WHERE high < low"""

CHECK_ACCEPTED_VALUES_SQL = f"""SELECT sector, count(*) AS rows FROM (
  SELECT {_title_case('sector')} AS sector FROM dim_metadata)
WHERE sector IS NOT NULL AND sector NOT IN ('Communication Services', 'Consumer Cyclical',
  'Consumer Discretionary', 'Energy', 'Financials', 'Healthcare', 'Industrials', 'Materials',
  'Real Estate', 'Technology', 'Utilities')
GROUP BY sector"""

CHECK_RELATIONSHIPS_SQL = f"""WITH {BARS}
SELECT symbol, count(*) AS rows FROM bars
WHERE symbol NOT IN (SELECT symbol FROM dim_metadata WHERE symbol IS NOT NULL)
GROUP BY symbol"""

CHECK_TABLE_KEYS_SQL = """SELECT 'stock_prices' AS table_name,
  symbol || '|' || strftime(date, '%Y-%m-%d') AS key_value, count(*) AS rows,
  count(DISTINCT (symbol, date, open_price, high, low, close_price, volume)) AS distinct_rows
FROM stock_prices GROUP BY symbol, date HAVING count(*) > 1
UNION ALL
SELECT 'dim_metadata', symbol, count(*), count(DISTINCT (symbol, company_name, sector))
FROM dim_metadata GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'fundamentals', symbol || '|' || strftime(period_end_date, '%Y-%m-%d') || '|' || metric,
  count(*), count(DISTINCT (symbol, period_end_date, form_type, metric, value, unit, filed_date))
FROM fundamentals GROUP BY symbol, period_end_date, metric HAVING count(*) > 1
UNION ALL
SELECT 'macros', series_id || '|' || strftime(date, '%Y-%m-%d'), count(*),
  count(DISTINCT (series_id, date, value))
FROM macros GROUP BY series_id, date HAVING count(*) > 1
UNION ALL
SELECT 'news_sentiment', symbol || '|' || url, count(*),
  count(DISTINCT (symbol, date, headline, sentiment_score, source, url))
FROM news_sentiment GROUP BY symbol, url HAVING count(*) > 1"""

TRUE_YOY_GROWTH_SQL = """WITH rev AS (
  SELECT symbol, period_end_date, form_type, max(CASE WHEN metric = 'revenue' THEN value END) AS revenue
  FROM fundamentals GROUP BY symbol, period_end_date, form_type),
cand AS (
  SELECT c.symbol, c.period_end_date, c.form_type, p.period_end_date AS prior_period_end,
    p.revenue AS prior_revenue,
    row_number() OVER (PARTITION BY c.symbol, c.period_end_date, c.form_type ORDER BY
      abs(datediff('day', p.period_end_date, c.period_end_date) - 365), p.period_end_date DESC) AS rn
  FROM rev c JOIN rev p ON c.symbol = p.symbol AND c.form_type = p.form_type
    AND datediff('day', p.period_end_date, c.period_end_date) BETWEEN 358 AND 372)
SELECT r.symbol, r.period_end_date, r.form_type, r.revenue, c.prior_period_end, c.prior_revenue,
  """ + _ratio_change("r.revenue", "c.prior_revenue", 4) + """ AS yoy_growth
FROM rev r LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON r.symbol = c.symbol
  AND r.period_end_date = c.period_end_date AND r.form_type = c.form_type
WHERE r.revenue IS NOT NULL"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "daily_returns": DAILY_RETURNS_SQL,
    "sma": SMA_SQL,
    "cumulative_return": CUMULATIVE_RETURN_SQL,
    "prices_enriched": PRICES_ENRICHED_SQL,
    "calendar_attributes": CALENDAR_ATTRIBUTES_SQL,
    "sector_volume_summary": SECTOR_VOLUME_SUMMARY_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "filings_wide": FILINGS_WIDE_SQL,
    "fundamental_metrics": FUNDAMENTAL_METRICS_SQL,
    "macro_daily_wide": MACRO_DAILY_WIDE_SQL,
    "macro_stock_context": MACRO_STOCK_CONTEXT_SQL,
    "sentiment_vs_returns": SENTIMENT_VS_RETURNS_SQL,
    "news_next_trading_day": NEWS_NEXT_TRADING_DAY_SQL,
    "latest_filings": LATEST_FILINGS_SQL,
    "resolve_cik": RESOLVE_CIK_SQL,
    "check_negative_prices": CHECK_NEGATIVE_PRICES_SQL,
    "check_negative_volume": CHECK_NEGATIVE_VOLUME_SQL,
    "check_high_low": CHECK_HIGH_LOW_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "check_table_keys": CHECK_TABLE_KEYS_SQL,
    "true_yoy_growth": TRUE_YOY_GROWTH_SQL,
}


# ---- landed documents ------------------------------------------------------------

_INT_TEXT = "regexp_full_match(trim({v}), '[+-]?[0-9]+')"

PRICE_DOCS = """price_docs AS (
  SELECT row_number() OVER () AS fid, path, fetched_at,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([^_]*)_', 1) AS symbol,
    json_extract(body, '$."Time Series (Daily)"') AS ts
  FROM landed_files WHERE feed = 'prices' AND json_valid(body) AND json_type(body) = 'OBJECT'),
price_entries AS (
  SELECT fid, path, fetched_at, symbol, k, json_extract(ts, '$."' || k || '"') AS e
  FROM (SELECT *, unnest(json_keys(ts)) AS k FROM price_docs WHERE json_type(ts) = 'OBJECT')),
price_values AS (
  SELECT fid, path, fetched_at, symbol, TRY_CAST(k AS DATE) AS date,
    json_extract_string(e, '$."1. open"') AS o, json_extract_string(e, '$."2. high"') AS h,
    json_extract_string(e, '$."3. low"') AS l, json_extract_string(e, '$."4. close"') AS c,
    json_extract_string(e, '$."5. volume"') AS v FROM price_entries),
price_bad AS (
  SELECT DISTINCT fid FROM price_values WHERE date IS NULL
    OR TRY_CAST(o AS DECIMAL(12,4)) IS NULL OR TRY_CAST(h AS DECIMAL(12,4)) IS NULL
    OR TRY_CAST(l AS DECIMAL(12,4)) IS NULL OR TRY_CAST(c AS DECIMAL(12,4)) IS NULL
    OR v IS NULL OR NOT """ + _INT_TEXT.format(v="v") + """),
parsed_prices AS (
  SELECT symbol, date, CAST(o AS DECIMAL(12,4)) AS open_price, CAST(h AS DECIMAL(12,4)) AS high,
    CAST(l AS DECIMAL(12,4)) AS low, CAST(c AS DECIMAL(12,4)) AS close_price,
    CAST(trim(v) AS BIGINT) AS volume, path, fetched_at
  FROM price_values WHERE fid NOT IN (SELECT fid FROM price_bad)),
landed_bars AS (
  SELECT symbol, date, open_price, high, low, close_price, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, path DESC) AS rn
    FROM parsed_prices) WHERE rn = 1)"""

PARSE_PRICES_SQL = f"""WITH {PRICE_DOCS}
SELECT symbol, date, open_price, high, low, close_price, volume, path,
  CAST(fetched_at AS TIMESTAMP) AS fetched_at FROM parsed_prices"""

CLASSIFY_PAYLOADS_SQL = """SELECT feed, path, CAST(fetched_at AS TIMESTAMP) AS fetched_at, CASE
  WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unreadable'
  WHEN list_contains(json_keys(body), 'Information') THEN 'quota'
  WHEN list_contains(json_keys(body), 'Note') THEN 'throttled'
  WHEN list_contains(json_keys(body), 'Error Message') THEN 'invalid'
  WHEN feed = 'prices' AND coalesce(CASE WHEN json_type(json_extract(body, '$."Time Series (Daily)"')) = 'OBJECT'
    THEN len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) END, 0) = 0 THEN 'empty'
  WHEN feed = 'news' AND coalesce(CASE WHEN json_type(json_extract(body, '$.articles')) = 'ARRAY'
    THEN json_array_length(json_extract(body, '$.articles')) END, 0) = 0 THEN 'empty'
  ELSE 'ok' END AS status
FROM landed_files"""

PROFILES_PARSED = """profile_latest AS (
  SELECT path, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, body DESC) AS rn
    FROM landed_files WHERE feed = 'profile') WHERE rn = 1),
profile_checked AS (
  SELECT *, CASE
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid'
    WHEN list_contains(json_keys(body), 'Information') THEN 'quota'
    WHEN list_contains(json_keys(body), 'Note') THEN 'throttled'
    WHEN coalesce(json_extract_string(body, '$.Symbol'), '') = '' THEN 'no_symbol' END AS reason
  FROM profile_latest),
parsed_profiles AS (
  SELECT json_extract_string(body, '$.Symbol') AS symbol,
    coalesce(json_extract_string(body, '$.Name'), '') AS company_name,
    coalesce(json_extract_string(body, '$.Sector'), '') AS sector, path, fetched_at
  FROM profile_checked WHERE reason IS NULL)"""

PARSE_PROFILES_SQL = f"""WITH {PROFILES_PARSED}
SELECT symbol, company_name, sector, path FROM parsed_profiles"""

MACRO_DOCS = """macro_docs AS (
  SELECT row_number() OVER () AS fid, path, fetched_at,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)_[^_]*$', 1) AS series_id,
    json_extract(body, '$.observations') AS obs
  FROM landed_files WHERE feed = 'macro' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.observations')) = 'ARRAY'),
macro_obs AS (
  SELECT fid, path, fetched_at, series_id, json_extract_string(o, '$.date') AS d,
    json_extract_string(o, '$.value') AS v
  FROM (SELECT *, unnest(CAST(obs AS JSON[])) AS o FROM macro_docs)),
macro_bad AS (
  SELECT DISTINCT fid FROM macro_obs WHERE TRY_CAST(d AS DATE) IS NULL
    OR (v IS DISTINCT FROM '.' AND TRY_CAST(v AS DECIMAL(12,6)) IS NULL)),
parsed_macros AS (
  SELECT series_id, CAST(d AS DATE) AS date, CAST(v AS DECIMAL(12,6)) AS value, path, fetched_at
  FROM macro_obs WHERE fid NOT IN (SELECT fid FROM macro_bad) AND v IS DISTINCT FROM '.')"""

PARSE_MACRO_SERIES_SQL = f"""WITH {MACRO_DOCS}
SELECT series_id, date, value, path, CAST(fetched_at AS TIMESTAMP) AS fetched_at FROM parsed_macros"""

NEWS_ARTICLES = """news_articles AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([^_]*)_', 1) AS symbol, path,
    fetched_at, json_extract_string(a, '$.title') AS title,
    json_extract_string(a, '$.publishedAt') AS published, json_extract_string(a, '$.url') AS url,
    json_extract_string(a, '$.source.name') AS source
  FROM (SELECT *, unnest(CAST(json_extract(body, '$.articles') AS JSON[])) AS a FROM landed_files
        WHERE feed = 'news' AND json_valid(body) AND json_type(body) = 'OBJECT'
          AND json_type(json_extract(body, '$.articles')) = 'ARRAY')),
news_reasons AS (
  SELECT *, CASE WHEN title IS NULL THEN 'no_title' WHEN title = '' THEN 'empty_title'
    WHEN title = '[Removed]' THEN 'removed' WHEN published IS NULL OR published = '' THEN 'no_date'
    ELSE 'kept' END AS reason FROM news_articles)"""

PARSE_NEWS_SQL = f"""WITH {NEWS_ARTICLES}
SELECT symbol, TRY_CAST(substr(published, 1, 10) AS DATE) AS date, title AS headline, source, url,
  path, CAST(fetched_at AS TIMESTAMP) AS fetched_at FROM news_reasons WHERE reason = 'kept'"""

CLEAN_HEADLINES_SQL = f"""WITH {NEWS_ARTICLES}
SELECT symbol, reason, count(*) AS articles FROM news_reasons GROUP BY symbol, reason"""

CLEAN_MACRO_OBSERVATIONS_SQL = """WITH docs AS (
  SELECT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)_[^_]*$', 1) AS series_id,
    TRY_CAST(regexp_extract(path, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\\.json$', 1) AS DATE) AS pd,
    fetched_at, CAST(json_extract(body, '$.observations') AS JSON[]) AS obs
  FROM landed_files WHERE feed = 'macro' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.observations')) = 'ARRAY'),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id
  ORDER BY pd DESC NULLS LAST, fetched_at DESC) AS rn FROM docs) WHERE rn = 1),
obs AS (SELECT series_id, json_extract_string(o, '$.value') AS v, json_extract_string(o, '$.date') AS d
  FROM (SELECT series_id, unnest(obs) AS o FROM newest))
SELECT n.series_id, CAST(len(n.obs) AS BIGINT) AS observations,
  CAST(coalesce(k.kept, 0) AS BIGINT) AS kept, CAST(len(n.obs) - coalesce(k.kept, 0) AS BIGINT) AS dropped,
  k.first_date, k.last_date
FROM newest n LEFT JOIN (
  SELECT series_id, count(*) FILTER (WHERE v IS DISTINCT FROM '.') AS kept,
    min(TRY_CAST(d AS DATE)) FILTER (WHERE v IS DISTINCT FROM '.') AS first_date,
    max(TRY_CAST(d AS DATE)) FILTER (WHERE v IS DISTINCT FROM '.') AS last_date
  FROM obs GROUP BY series_id) k ON n.series_id = k.series_id"""

LAND_RAW_SQL = """SELECT feed, entity, snapshot_date, file_name, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
  body FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, entity, snapshot_date, file_name
    ORDER BY fetched_at DESC, body DESC) AS rn FROM (
    SELECT feed,
      CASE WHEN regexp_extract(path, '^([^/]*)/', 1) = 'fred'
        THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)_[^_]*$', 1)
        ELSE regexp_extract(path, '^([^/]*)/', 1) END AS entity,
      CAST(fetched_at AS DATE) AS snapshot_date, regexp_extract(path, '([^/]*)$', 1) AS file_name,
      fetched_at, body FROM landed_files)) WHERE rn = 1"""

NEW_ROWS = f"""{PRICE_DOCS},
marks AS (SELECT symbol, max(date) AS max_date FROM stock_prices GROUP BY symbol),
new_rows AS (
  SELECT b.* FROM landed_bars b LEFT JOIN marks m ON b.symbol = m.symbol
  WHERE m.max_date IS NULL OR b.date > m.max_date)"""

NEW_ROWS_ONLY_SQL = f"""WITH {NEW_ROWS}
SELECT * FROM new_rows"""

INSERT_IF_ABSENT_SQL = f"""WITH {PRICE_DOCS}
SELECT * FROM stock_prices
UNION ALL
SELECT b.* FROM landed_bars b
WHERE NOT EXISTS (SELECT 1 FROM stock_prices s WHERE s.symbol = b.symbol AND s.date = b.date)"""

REPLACE_BY_KEY_SQL = f"""WITH {PRICE_DOCS}
SELECT s.* FROM stock_prices s
WHERE NOT EXISTS (SELECT 1 FROM landed_bars b WHERE s.symbol = b.symbol AND s.date = b.date)
UNION ALL
SELECT * FROM landed_bars"""

PRICE_REVISIONS_SQL = f"""WITH {PRICE_DOCS},
{BARS}
SELECT s.symbol, s.date, s.close_price AS stored_close, l.close_price AS landed_close,
  s.volume AS stored_volume, l.volume AS landed_volume,
  concat_ws(',', CASE WHEN s.open_price IS DISTINCT FROM l.open_price THEN 'open_price' END,
    CASE WHEN s.high IS DISTINCT FROM l.high THEN 'high' END,
    CASE WHEN s.low IS DISTINCT FROM l.low THEN 'low' END,
    CASE WHEN s.close_price IS DISTINCT FROM l.close_price THEN 'close_price' END,
    CASE WHEN s.volume IS DISTINCT FROM l.volume THEN 'volume' END) AS changed
FROM bars s JOIN landed_bars l ON s.symbol = l.symbol AND s.date = l.date
WHERE s.open_price IS DISTINCT FROM l.open_price OR s.high IS DISTINCT FROM l.high
  OR s.low IS DISTINCT FROM l.low OR s.close_price IS DISTINCT FROM l.close_price
  OR s.volume IS DISTINCT FROM l.volume"""

ENFORCE_CONSTRAINTS_SQL = f"""WITH {NEW_ROWS},
{PROFILES_PARSED},
known AS (SELECT symbol FROM dim_metadata UNION SELECT symbol FROM parsed_profiles)
SELECT symbol, date, 'not_null' AS rule, 'symbol' AS column_name FROM new_rows WHERE symbol IS NULL
UNION ALL
SELECT symbol, date, 'not_null', 'date' FROM new_rows WHERE date IS NULL
UNION ALL
SELECT symbol, date, 'foreign_key', 'symbol' FROM new_rows
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM known WHERE symbol IS NOT NULL)"""

LOAD_DIM_DATE_SQL = f"""WITH {NEW_ROWS},
dates AS (SELECT DISTINCT date FROM stock_prices UNION SELECT DISTINCT date FROM new_rows)
SELECT date, CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
  CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(date) AS INTEGER) AS week_of_year
FROM dates"""

LOAD_DIM_METADATA_SQL = f"""WITH {NEW_ROWS},
{PROFILES_PARSED},
incoming AS (SELECT symbol, company_name, sector FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, path DESC) AS rn
  FROM parsed_profiles WHERE symbol IN (SELECT symbol FROM new_rows)) WHERE rn = 1)
SELECT * FROM dim_metadata
UNION ALL
SELECT * FROM incoming WHERE symbol NOT IN (SELECT symbol FROM dim_metadata WHERE symbol IS NOT NULL)"""

SYMBOLS_MISSING_PROFILE_SQL = f"""WITH {PROFILES_PARSED}
SELECT p.symbol, count(*) AS price_rows, min(p.date) AS first_date, max(p.date) AS last_date,
  bool_or(l.symbol IS NOT NULL) AS landed_profile
FROM stock_prices p
LEFT JOIN (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM parsed_profiles) l ON p.symbol = l.symbol
WHERE p.symbol NOT IN (SELECT symbol FROM dim_metadata WHERE symbol IS NOT NULL)
GROUP BY p.symbol"""

LOAD_MACROS_SQL = f"""WITH {MACRO_DOCS},
batch AS (SELECT series_id, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY
    TRY_CAST(regexp_extract(path, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.json$', 1) AS DATE) DESC NULLS LAST,
    fetched_at DESC) AS rn
  FROM parsed_macros WHERE date >= DATE '2020-01-01') WHERE rn = 1)
SELECT * FROM macros
UNION ALL
SELECT b.* FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM macros m WHERE m.series_id = b.series_id AND m.date = b.date)"""

CHECK_CUMULATIVE_BASE_SQL = f"""WITH {ENRICHED}
SELECT symbol, date, close_price FROM enriched
WHERE close_price IS NOT NULL AND {_ratio_change('close_price', 'first_close', 6)} IS NULL"""

BULK_LOAD_JSONL_SQL = """SELECT substr(symbol, 1, 10) AS symbol, date, substr(headline, 1, 500) AS headline,
  sentiment_score, substr(source, 1, 500) AS source, substr(url, 1, 500) AS url FROM news_sentiment"""

COMPACT_TABLE_SQL = """SELECT * FROM stock_prices"""

STREAM_NEWS_DAILY_SENTIMENT_SQL = """SELECT symbol, date, count(*) AS headline_count,
  CAST(sum(sentiment_score) AS DECIMAL(25,4)) AS score_sum,
  CAST(sum(sentiment_score) AS DOUBLE) / count(*) AS avg_sentiment_score
FROM news_sentiment GROUP BY symbol, date"""

INGEST_PRICES_SQL = f"""WITH {NEW_ROWS}
SELECT * FROM stock_prices
UNION ALL
SELECT * FROM new_rows"""

REFERENCE_SQL.update({
    "classify_payloads": CLASSIFY_PAYLOADS_SQL,
    "parse_prices": PARSE_PRICES_SQL,
    "parse_profiles": PARSE_PROFILES_SQL,
    "parse_macro_series": PARSE_MACRO_SERIES_SQL,
    "parse_news": PARSE_NEWS_SQL,
    "clean_headlines": CLEAN_HEADLINES_SQL,
    "clean_macro_observations": CLEAN_MACRO_OBSERVATIONS_SQL,
    "land_raw": LAND_RAW_SQL,
    "new_rows_only": NEW_ROWS_ONLY_SQL,
    "export_jsonl": NEW_ROWS_ONLY_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "stream_ingest_prices": INSERT_IF_ABSENT_SQL,
    "ingest_prices": INGEST_PRICES_SQL,
    "replace_by_key": REPLACE_BY_KEY_SQL,
    "price_revisions": PRICE_REVISIONS_SQL,
    "enforce_constraints": ENFORCE_CONSTRAINTS_SQL,
    "load_dim_date": LOAD_DIM_DATE_SQL,
    "load_dim_metadata": LOAD_DIM_METADATA_SQL,
    "symbols_missing_profile": SYMBOLS_MISSING_PROFILE_SQL,
    "load_macros": LOAD_MACROS_SQL,
    "ingest_macros": LOAD_MACROS_SQL,
    "check_cumulative_base": CHECK_CUMULATIVE_BASE_SQL,
    "bulk_load_jsonl": BULK_LOAD_JSONL_SQL,
    "compact_table": COMPACT_TABLE_SQL,
    "stream_news_daily_sentiment": STREAM_NEWS_DAILY_SENTIMENT_SQL,
})


# ---- filings, snapshots, checks -----------------------------------------------------

FILING_FACTS = """filing_docs AS (
  SELECT row_number() OVER () AS fid, path, fetched_at,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^([^_]*)_', 1) AS symbol,
    json_extract(body, '$.facts."us-gaap"') AS g
  FROM landed_files WHERE feed = 'filings' AND json_valid(body) AND json_type(body) = 'OBJECT'),
filing_concepts AS (
  SELECT fid, path, fetched_at, symbol, concept, json_extract(g, '$."' || concept || '".units') AS units
  FROM (SELECT *, unnest(json_keys(g)) AS concept FROM filing_docs WHERE json_type(g) = 'OBJECT')),
filing_units AS (
  SELECT fid, path, fetched_at, symbol, concept, unit, json_extract(units, '$."' || unit || '"') AS arr
  FROM (SELECT *, unnest(json_keys(units)) AS unit FROM filing_concepts WHERE json_type(units) = 'OBJECT')),
filing_facts AS (
  SELECT fid, path, fetched_at, symbol, concept, unit, json_extract_string(f, '$.end') AS e,
    json_extract_string(f, '$.val') AS v, json_extract_string(f, '$.form') AS form,
    json_extract_string(f, '$.filed') AS filed
  FROM (SELECT *, unnest(CAST(arr AS JSON[])) AS f FROM filing_units WHERE json_type(arr) = 'ARRAY')),
kept_facts AS (
  SELECT *, CASE concept WHEN 'Revenues' THEN 'revenue' WHEN 'NetIncomeLoss' THEN 'net_income'
    WHEN 'EarningsPerShareDiluted' THEN 'eps_diluted' WHEN 'LongTermDebt' THEN 'long_term_debt'
    WHEN 'Assets' THEN 'total_assets' END AS metric
  FROM filing_facts WHERE concept IN ('Revenues', 'NetIncomeLoss', 'EarningsPerShareDiluted',
    'LongTermDebt', 'Assets') AND form IN ('10-K', '10-Q')),
bad_filings AS (
  SELECT DISTINCT fid FROM kept_facts
  WHERE TRY_CAST(e AS DATE) IS NULL OR TRY_CAST(v AS DECIMAL(20,4)) IS NULL),
parsed_facts AS (
  SELECT symbol, CAST(e AS DATE) AS period_end_date, form AS form_type, metric,
    CAST(v AS DECIMAL(20,4)) AS value, unit, TRY_CAST(filed AS DATE) AS filed_date, path, fetched_at
  FROM kept_facts WHERE fid NOT IN (SELECT fid FROM bad_filings))"""

PARSE_COMPANY_FACTS_SQL = f"""WITH {FILING_FACTS}
SELECT symbol, period_end_date, form_type, metric, value, unit, filed_date, path,
  CAST(fetched_at AS TIMESTAMP) AS fetched_at FROM parsed_facts"""

SELECT_FILINGS_SQL = f"""WITH {FILING_FACTS}
SELECT concept, form, count(*) AS facts,
  coalesce(concept IN ('Revenues', 'NetIncomeLoss', 'EarningsPerShareDiluted', 'LongTermDebt', 'Assets')
    AND form IN ('10-K', '10-Q'), false) AS kept,
  CASE WHEN concept IN ('Revenues', 'NetIncomeLoss', 'EarningsPerShareDiluted', 'LongTermDebt', 'Assets')
    AND form IN ('10-K', '10-Q') THEN CASE concept WHEN 'Revenues' THEN 'revenue'
    WHEN 'NetIncomeLoss' THEN 'net_income' WHEN 'EarningsPerShareDiluted' THEN 'eps_diluted'
    WHEN 'LongTermDebt' THEN 'long_term_debt' ELSE 'total_assets' END END AS metric
FROM filing_facts GROUP BY concept, form"""

LOAD_FUNDAMENTALS_SQL = f"""WITH {FILING_FACTS},
batch AS (SELECT symbol, period_end_date, form_type, metric, value, unit, filed_date FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, period_end_date, metric ORDER BY
    filed_date DESC NULLS LAST, unit DESC NULLS LAST, form_type DESC NULLS LAST,
    value DESC NULLS LAST) AS rn FROM parsed_facts) WHERE rn = 1)
SELECT * FROM fundamentals
UNION ALL
SELECT b.* FROM batch b WHERE NOT EXISTS (SELECT 1 FROM fundamentals f WHERE f.symbol = b.symbol
  AND f.period_end_date = b.period_end_date AND f.metric = b.metric)"""

SNAPSHOTS = """files AS (
  SELECT *, regexp_extract(path, '^([^/]+)/', 1) AS folder, regexp_extract(path, '^[^/]+/([^/]+)$', 1) AS fname,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid
  FROM landed_files),
keyed AS (SELECT *, list_contains(json_keys(body), 'Information')
    OR list_contains(json_keys(body), 'Note') OR list_contains(json_keys(body), 'Error Message') AS err,
  CASE WHEN json_type(json_extract(body, '$."Time Series (Daily)"')) = 'OBJECT'
    THEN len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) ELSE 0 END AS bars,
  coalesce(json_extract_string(body, '$.Symbol'), '') AS sym_text
  FROM (SELECT * FROM files WHERE valid)),
price_c AS (
  SELECT folder AS symbol, path, fetched_at,
    CAST(regexp_extract(fname, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\\.json$', 1) AS DATE) AS pd
  FROM keyed WHERE feed = 'prices' AND folder <> '' AND regexp_full_match(fname, '.*_[0-9]{4}-[0-9]{2}-[0-9]{2}\\.json')
    AND fname = folder || '_' || regexp_extract(fname, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\\.json$', 1) || '.json'
    AND NOT err AND bars > 0),
best_price AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol
  ORDER BY pd DESC, fetched_at DESC, path DESC) AS rn FROM price_c) WHERE rn = 1),
profile_c AS (
  SELECT folder AS symbol, path, fetched_at FROM keyed
  WHERE feed = 'profile' AND folder <> '' AND fname = folder || '_metadata.json' AND NOT err
    AND sym_text <> ''),
best_profile AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol
  ORDER BY fetched_at DESC, path DESC) AS rn FROM profile_c) WHERE rn = 1),
symbols AS (SELECT DISTINCT folder AS symbol FROM files
  WHERE folder <> '' AND starts_with(fname, folder || '_')),
snapshots AS (
  SELECT s.symbol, p.path AS price_path, p.fetched_at AS price_fetched_at, f.path AS profile_path,
    p.path IS NULL AS missing
  FROM symbols s LEFT JOIN best_price p ON s.symbol = p.symbol LEFT JOIN best_profile f ON s.symbol = f.symbol)"""

LATEST_SNAPSHOTS_SQL = f"""WITH {SNAPSHOTS}
SELECT symbol, price_path, CAST(price_fetched_at AS TIMESTAMP) AS price_fetched_at, profile_path,
  missing FROM snapshots"""

REPLAY_PRICES_SQL = f"""WITH {SNAPSHOTS},
{PRICE_DOCS},
batch AS (SELECT symbol, date, open_price, high, low, close_price, volume FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.symbol, p.date ORDER BY p.fetched_at DESC, p.path DESC) AS rn
  FROM parsed_prices p JOIN snapshots c ON p.path = c.price_path AND p.fetched_at = c.price_fetched_at)
  WHERE rn = 1)
SELECT s.* FROM stock_prices s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol = s.symbol AND b.date = s.date)
UNION ALL
SELECT * FROM batch"""

CHECK_NOT_NULL_SQL = f"""WITH {ENRICHED},
perf AS (SELECT symbol || '_' || strftime(date, '%Y-%m-%d') AS symbol_date, * FROM enriched)
SELECT model, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'stock_prices' AS model, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM stock_prices
  UNION ALL SELECT 'stock_prices', 'date', count(*) FILTER (WHERE date IS NULL) FROM stock_prices
  UNION ALL SELECT 'stock_prices', 'open_price', count(*) FILTER (WHERE open_price IS NULL) FROM stock_prices
  UNION ALL SELECT 'stock_prices', 'high', count(*) FILTER (WHERE high IS NULL) FROM stock_prices
  UNION ALL SELECT 'stock_prices', 'low', count(*) FILTER (WHERE low IS NULL) FROM stock_prices
  UNION ALL SELECT 'stock_prices', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM stock_prices
  UNION ALL SELECT 'stock_prices', 'volume', count(*) FILTER (WHERE volume IS NULL) FROM stock_prices
  UNION ALL SELECT 'dim_metadata', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM dim_metadata
  UNION ALL SELECT 'dim_metadata', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM dim_metadata
  UNION ALL SELECT 'dim_metadata', 'sector', count(*) FILTER (WHERE sector IS NULL) FROM dim_metadata
  UNION ALL SELECT 'fundamentals', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM fundamentals
  UNION ALL SELECT 'fundamentals', 'period_end_date', count(*) FILTER (WHERE period_end_date IS NULL) FROM fundamentals
  UNION ALL SELECT 'fundamentals', 'metric', count(*) FILTER (WHERE metric IS NULL) FROM fundamentals
  UNION ALL SELECT 'macros', 'series_id', count(*) FILTER (WHERE series_id IS NULL) FROM macros
  UNION ALL SELECT 'macros', 'date', count(*) FILTER (WHERE date IS NULL) FROM macros
  UNION ALL SELECT 'macros', 'value', count(*) FILTER (WHERE value IS NULL) FROM macros
  UNION ALL SELECT 'news_sentiment', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM news_sentiment
  UNION ALL SELECT 'news_sentiment', 'date', count(*) FILTER (WHERE date IS NULL) FROM news_sentiment
  UNION ALL SELECT 'news_sentiment', 'headline', count(*) FILTER (WHERE headline IS NULL) FROM news_sentiment
  UNION ALL SELECT 'news_sentiment', 'sentiment_score', count(*) FILTER (WHERE sentiment_score IS NULL) FROM news_sentiment
  UNION ALL SELECT 'news_sentiment', 'url', count(*) FILTER (WHERE url IS NULL) FROM news_sentiment
  UNION ALL SELECT 'daily_performance', 'symbol_date', count(*) FILTER (WHERE symbol_date IS NULL) FROM perf
  UNION ALL SELECT 'daily_performance', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM perf
  UNION ALL SELECT 'daily_performance', 'date', count(*) FILTER (WHERE date IS NULL) FROM perf
  UNION ALL SELECT 'daily_performance', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM perf
  UNION ALL SELECT 'daily_performance', 'sector', count(*) FILTER (WHERE sector IS NULL) FROM perf
  UNION ALL SELECT 'daily_performance', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM perf
  UNION ALL SELECT 'macro_stock_context', 'symbol', count(*) FILTER (WHERE symbol IS NULL) FROM perf
  UNION ALL SELECT 'macro_stock_context', 'date', count(*) FILTER (WHERE date IS NULL) FROM perf
  UNION ALL SELECT 'macro_stock_context', 'sector', count(*) FILTER (WHERE sector IS NULL) FROM perf
  UNION ALL SELECT 'macro_stock_context', 'daily_return', count(*) FILTER (WHERE daily_return IS NULL) FROM perf
  UNION ALL SELECT 'macro_stock_context', 'close_price', count(*) FILTER (WHERE close_price IS NULL) FROM perf)"""

CHECK_UNIQUE_SQL = f"""WITH {ENRICHED},
perf AS (SELECT symbol || '_' || strftime(date, '%Y-%m-%d') AS symbol_date FROM enriched)
SELECT 'dim_metadata' AS model, 'symbol' AS column_name, symbol AS value, count(*) AS occurrences
FROM dim_metadata WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'news_sentiment', 'url', url, count(*) FROM news_sentiment WHERE url IS NOT NULL
GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'daily_performance', 'symbol_date', symbol_date, count(*) FROM perf WHERE symbol_date IS NOT NULL
GROUP BY symbol_date HAVING count(*) > 1"""

SECTOR_SENTIMENT_DAILY_SQL = f"""WITH {ENRICHED},
summary AS (SELECT sector, date, CAST(sum(volume) AS BIGINT) AS total_volume,
  CASE WHEN count(daily_return) > 0 THEN CAST(sum(daily_return) AS DOUBLE) / count(daily_return) END
    AS avg_daily_return FROM enriched GROUP BY sector, date),
news AS (SELECT p.sector, n.date, count(*) AS headline_count,
  CAST(sum(n.sentiment_score) AS DOUBLE) / count(*) AS avg_sentiment_score
  FROM news_sentiment n LEFT JOIN profiles p ON n.symbol = p.symbol GROUP BY p.sector, n.date)
SELECT n.sector, n.date, n.headline_count, n.avg_sentiment_score, s.total_volume, s.avg_daily_return
FROM news n LEFT JOIN summary s ON n.sector IS NOT DISTINCT FROM s.sector AND n.date = s.date"""

EXPORT_REPORTS_CSV_SQL = f"""WITH {BARS},
prev AS (SELECT symbol, date, close_price,
  lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM bars)
SELECT symbol, strftime(date, '%Y-%m-%d') AS date, CAST(close_price AS VARCHAR) AS close_price,
  CAST(prev_close AS VARCHAR) AS prev_close,
  CAST({_ratio_change('close_price', 'prev_close', 4)} AS VARCHAR) AS daily_return FROM prev"""

REFERENCE_SQL.update({
    "parse_company_facts": PARSE_COMPANY_FACTS_SQL,
    "select_filings": SELECT_FILINGS_SQL,
    "load_fundamentals": LOAD_FUNDAMENTALS_SQL,
    "ingest_fundamentals": LOAD_FUNDAMENTALS_SQL,
    "latest_snapshots": LATEST_SNAPSHOTS_SQL,
    "replay_prices": REPLAY_PRICES_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "sector_sentiment_daily": SECTOR_SENTIMENT_DAILY_SQL,
    "export_reports_csv": EXPORT_REPORTS_CSV_SQL,
})
