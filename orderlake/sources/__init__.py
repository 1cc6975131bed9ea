"""Readers and writers: source tables, lake layers, JDBC and the status feed."""
