"""Data sources and sinks: warehouse tables, input folders, the sensor API and databases."""
