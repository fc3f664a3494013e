"""Data sources and sinks: input tables, downloaded files, CSV outputs and persisted tables."""
