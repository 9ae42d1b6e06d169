"""Operators for preparing language-model training data, and jobs over a folder of tables."""
