"""Data sources and sinks: input files, tables, the API and JDBC."""
