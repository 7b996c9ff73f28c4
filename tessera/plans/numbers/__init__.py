"""Jobs over tab-separated integer files."""
