"""Scans of landed tables and payloads, and stage-table sinks."""
