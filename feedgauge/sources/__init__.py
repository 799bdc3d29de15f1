"""Event log readers for tables, directories, streams, text exports and SQL databases."""
