"""Text corpus preprocessing for language model training.

Each operator is a DataFrame function in its own module; :mod:`tunefold.llm.jobs` applies
them to the tables in a data directory. Nothing else in the library imports this package.

Operators read only the columns they specify, so additional columns may have any name.
"""
