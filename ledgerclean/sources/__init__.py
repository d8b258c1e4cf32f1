"""Readers and writers: declared-schema tables, JDBC, snapshot stores."""
