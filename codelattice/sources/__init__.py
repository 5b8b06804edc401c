"""Data sources and sinks: tables, folders, message logs and stores."""
