"""DataFrame-to-DataFrame operators of the deal engine."""
