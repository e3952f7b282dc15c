"""Operators that turn raw text into training data for language models.

All operators take a DataFrame with `doc_id` and `text` columns. Other columns never affect
processing, regardless of their names, and null text is treated as an empty string.
"""
