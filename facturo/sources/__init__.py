"""Scans of stored tables and raw inputs, and the sinks that write results."""
