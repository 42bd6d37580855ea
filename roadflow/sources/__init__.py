"""Data I/O: declared schemas, raw inputs, landed files, stored tables and exports."""
