"""Readers and writers of the lake: staged events, the event store and the zone table."""
