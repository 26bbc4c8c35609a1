"""Data sources and sinks: table directories, the store, landing files and the vendor API."""
