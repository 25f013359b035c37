"""Structured Streaming forms of the collector: landed hits and snapshot folders."""
