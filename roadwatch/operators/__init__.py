"""DataFrame-to-DataFrame operators of the footage pipeline."""
