"""Operators that turn a raw text corpus into training data for language models.

Each operator reads only the columns it specifies, so extra columns cannot cause name collisions. Operators that
return documents preserve all input columns.
"""
