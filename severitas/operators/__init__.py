"""DataFrame-in, DataFrame-out operators of the severity analysis."""
