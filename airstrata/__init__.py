"""Layered air-quality analytics for sensor networks on Apache Spark.

Sensor responses are landed as JSON, flattened into a raw table, validated into a detail store and
aggregated into a half-hourly mart that dashboards, reports and models read.
"""

__version__ = "0.2.0"
