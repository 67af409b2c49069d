"""Data sources and sinks: input schemas, readers, output tables and the shared workspace."""
