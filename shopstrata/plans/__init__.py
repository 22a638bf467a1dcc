"""Marketplace business logic as DataFrame transformations. Nothing here reads or writes a table.

A parameter named after a silver or gold table (``orders``, ``dim_geography``) expects that table.
"""
