"""Analytics on staged prices, features and trades, implemented as DataFrame transformations."""
