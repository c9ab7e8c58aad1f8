"""End-to-end jobs over a data folder of corpus tables."""
