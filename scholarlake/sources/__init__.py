"""Data sources and sinks: dumps, the event archive, the warehouse and scratch storage."""
