"""Text-corpus preparation for training data: filters, deduplication, archives and packing.

Every operator is a function from DataFrame to DataFrame.  jobs.py applies each
one to its table with production parameters.
"""
