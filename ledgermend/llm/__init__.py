"""LLM training data preparation: fingerprinting, filtering, formatting and sequence packing.

Operators take DataFrames and parameters; `queries` applies them to a directory of tables. Nothing
else in the library imports this package.
"""
