"""Data sources and sinks: feed files, stored tables, the lookup service and the run log."""
