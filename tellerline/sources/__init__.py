"""Data sources and sinks: tables, streams, message files and relational databases."""
