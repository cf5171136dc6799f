"""Data sources and sinks: input tables, CSV uploads, CSV exports and the warehouse."""
