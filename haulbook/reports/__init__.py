"""Read-only analyses of pay, ratings, orders and data quality."""
