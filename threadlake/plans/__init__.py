"""Batch jobs that chain sources, operators and sinks: Bronze -> Silver -> Gold -> database."""
