"""Operators for preparing text, page and embedding collections as training data.

Each module holds one operator with its own docstring; :mod:`queries` applies them
to whole tables.  Nothing outside this subpackage imports it.
"""
