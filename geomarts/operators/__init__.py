"""Domain operators: pure ``DataFrame -> DataFrame`` functions over the event log."""
