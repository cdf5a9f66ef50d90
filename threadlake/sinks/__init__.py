"""Sinks: date-partitioned lake tables, landed Bronze files, TSV export and the database."""
