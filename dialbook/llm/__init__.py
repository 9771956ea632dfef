"""Operators that prepare text, vectors and web pages as language-model training data.

Nothing else in the package imports this one; it can be left out of an install.
"""
