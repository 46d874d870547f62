"""Models trained on the order history.

Each predictive model takes a cutoff date, trains only on orders up to that date, and returns its predictions
alongside the actual outcomes. Use the latest order date as the cutoff to predict future outcomes.
"""
