"""Report plans and whole jobs over the published tables."""
