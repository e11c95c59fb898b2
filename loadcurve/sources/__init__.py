"""Readers and writers: input tables, zones, stores and warehouse tables."""
