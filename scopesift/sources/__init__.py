"""Readers and writers for tables with declared schemas, folders of files, CSV, stores and models."""
