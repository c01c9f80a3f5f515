"""Data quality reports on the feed, the loads and sensor health."""
