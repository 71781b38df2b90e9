"""Readers and writers: CSV deliveries, the Parquet lake, warehouse tables and shared storage."""
