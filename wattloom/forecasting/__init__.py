"""Models of household consumption that are fitted, saved and applied on Spark."""
