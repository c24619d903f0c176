"""Predictive models for registry and feed data. Each trains on historical data and scores only later data."""
