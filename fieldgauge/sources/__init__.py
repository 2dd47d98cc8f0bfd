"""Readers and writers for files, managed tables, JDBC databases and the metastore."""
