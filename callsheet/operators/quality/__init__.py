"""Data quality checks. Each check returns its failing rows, so an empty result means it passed."""
