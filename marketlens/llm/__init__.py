"""Operators that prepare training text: filters, deduplication, scoring, mixing and archives.

Every module holds one operator as a ``DataFrame -> DataFrame`` function and
the job that applies it to the tables of a data folder.
"""
