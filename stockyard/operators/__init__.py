"""DataFrame operators: bars, indicators, keyed merges, filings, macros, checks."""
