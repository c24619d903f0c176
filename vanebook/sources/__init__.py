"""Readers and writers: input tables, stored tables, relational databases and HTTP endpoints."""
