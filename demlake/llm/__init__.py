"""Operators for building training data from text: each takes and returns DataFrames."""
