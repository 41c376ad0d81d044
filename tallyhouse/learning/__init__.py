"""Machine learning models trained on the star schema.

Each model aggregates the fact table into a small training set and scores with native column
expressions.
"""
