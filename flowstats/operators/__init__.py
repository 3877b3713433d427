"""DataFrame-to-DataFrame operators. Each works on a whole table or on one micro-batch."""
