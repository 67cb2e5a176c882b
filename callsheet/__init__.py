"""Build a ranked list of accounts for Sales to call, with score explanations, from product events and CI records.

``sources`` reads and writes tables, ``functions`` contains generic column and DataFrame helpers, ``operators``
implements the business logic as DataFrame transformations, ``plans`` composes those into jobs over a data folder, and
``streaming`` updates the same tables incrementally from feeds.
"""

__version__ = "0.1.0"
