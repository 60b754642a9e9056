"""DataFrame-to-DataFrame operators of the warehouse and the fraud rules."""
