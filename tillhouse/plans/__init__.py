"""Retail DataFrame transformations. Jobs decide where the results are written."""
