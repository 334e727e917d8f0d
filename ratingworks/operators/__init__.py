"""DataFrame operators: splitting, quantiles, exploration, the bias model and its tuning."""
