"""Readers and writers for landed feeds, dimensions and warehouse tables."""
