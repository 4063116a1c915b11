"""Customer profiles, purchase behavior and recommended sales actions.

The walk-in customer accounts for a large share of all orders. To avoid the resulting data skew, this package
aggregates orders before sorting or joining by customer.
"""
