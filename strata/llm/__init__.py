"""Operators that prepare text for language-model training, and the jobs built from them.

Each operator module holds DataFrame-to-DataFrame functions; ``jobs`` binds them to named
input tables.  Nothing else in the library imports this package.
"""
