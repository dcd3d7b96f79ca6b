"""Readers and writers: the shop's input tables, the warehouse, CSV, text files and JDBC."""
