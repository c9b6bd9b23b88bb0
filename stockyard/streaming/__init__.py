"""Structured Streaming forms of the news aggregation and the price load."""
