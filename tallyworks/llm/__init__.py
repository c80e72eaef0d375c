"""Text corpus preprocessing for language model training.

This package depends on the rest of the library, but not vice versa.

Unless documented otherwise, every operator processes full texts of any length, treats null text as
empty, handles duplicate rows and null ids like any other rows, returns no rows for empty input, and
ignores extra columns regardless of their names. Filters pass extra columns through.
"""
