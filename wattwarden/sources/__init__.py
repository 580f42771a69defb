"""I/O for input tables, stored tables and CSV files. Every read uses an explicit schema."""
