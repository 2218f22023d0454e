"""DataFrame operators of the incentive programme, grouped by subject."""
