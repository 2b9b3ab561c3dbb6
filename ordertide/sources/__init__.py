"""Sources and sinks for messages and tables."""
