"""Data sources and sinks: CSV uploads, the message topic and tables."""
