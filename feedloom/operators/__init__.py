"""DataFrame -> DataFrame jobs of the feed pipeline."""
