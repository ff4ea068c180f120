"""Readers and writers: raw logs, exchange files, reports and catalogs."""
