"""DataFrame-to-DataFrame steps of the risk engine."""
