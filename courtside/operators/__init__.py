"""DataFrame -> DataFrame operators over head-to-head results."""
