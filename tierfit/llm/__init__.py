"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not import this package. Unless documented otherwise, each operator reads documents
from the columns ``doc_id`` (an integer) and ``text``, passes all other columns through, and overwrites any
input column with the same name as an output column.
"""
