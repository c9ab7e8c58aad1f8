"""Readers for the corpus tables, the source store's listings and documents, and local folders."""
