"""DataFrame-to-DataFrame operators of the transaction warehouse."""
