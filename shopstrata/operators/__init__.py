"""Generic DataFrame transformations with no marketplace-specific logic.

All are designed for skewed data, where a single key may account for a third of all rows.
"""
