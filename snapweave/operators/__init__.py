"""Transformations of DataFrames that know no table by name.

Building a plan may run a short job that looks for heavy keys. Otherwise they are lazy, except for
the iterative and the learning ones, which say so.
"""
