"""Readers and writers for document, file, JDBC and warehouse stores."""
