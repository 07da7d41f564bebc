"""Models trained on sales data, each with the figures needed to evaluate it."""
