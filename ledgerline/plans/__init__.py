"""Warehouse sinks, composed daily jobs and the named query catalogue."""
