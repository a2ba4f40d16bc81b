"""Statistical trading models, fitted with Spark on the full dataset rather than a sample."""
