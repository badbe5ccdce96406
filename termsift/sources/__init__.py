"""Readers and writers: review tables, the JSON-lines feed, the stop list, the index and text exports."""
