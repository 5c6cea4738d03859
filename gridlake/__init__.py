"""gridlake: Spark jobs for electricity-network telemetry.

Meter readings arrive as landed tables or as a JSON message topic. The
library decodes and validates them into bronze and silver layers, builds a
gold star schema of per-minute demand, solar and fault metrics with a time
dimension and versioned price and location dimensions, derives electrical
measures and fault codes, and answers the dashboard's KPI queries. Every
operator is a ``DataFrame -> DataFrame`` function, so the same code serves
batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
