"""Data sources and sinks: the lake, the warehouse, the forecast service and relational databases."""
