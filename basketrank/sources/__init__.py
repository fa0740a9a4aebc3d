"""Readers and writers: stored tables, the raw month log tree, parsed order
events, the JSON-lines rated log and published recommendation collections."""
