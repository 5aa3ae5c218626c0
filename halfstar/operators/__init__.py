"""Reusable operators that transform DataFrames or fit small models on them."""
