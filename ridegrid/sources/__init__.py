"""Data sources and sinks: tables, trip files, message brokers and snapshot directories."""
