"""Reading feed lines and event tables, and writing the published tables."""
