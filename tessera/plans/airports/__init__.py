"""Airport jobs over typed records and raw comma-separated export lines."""
