"""Snapshot sources and sinks: typed reading of snapshot objects, routing of
snapshot files, JSON-lines and XML-row exports."""
