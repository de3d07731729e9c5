"""Readers and writers for the tables and file formats shared between jobs."""
