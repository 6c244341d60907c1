"""Readers of landed provider data, landing jobs and sinks."""
