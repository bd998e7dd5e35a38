"""Readers: catalogue pages, exported CSV, file listings and JDBC databases."""
