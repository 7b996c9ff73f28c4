"""Web server log jobs over raw tab-separated request lines."""
