"""DataFrame-to-DataFrame operators of the attention pipeline."""
