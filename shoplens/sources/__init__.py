"""Readers of the input tables and streams, and the sinks jobs write to."""
