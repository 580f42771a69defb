"""Structured Streaming jobs for ingestion, anomaly detection and forecasting.

Detectors need the latest readings of each series. Spark's keyed state would send all of a series'
new rows to one task, so these jobs store their state in tables instead and run the batch
operators on every micro-batch. This spreads a dense series across many tasks, gives streaming and
backfill runs the same scores, and lets the state be seeded from historical data.
"""
