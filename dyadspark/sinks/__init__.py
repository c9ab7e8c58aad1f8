"""File sinks: one file per row, written under a temporary name and renamed into place."""
