"""Preparation of text corpora for language-model training.

Operators take DataFrames of documents and return DataFrames. Each module also
holds a report function of (spark, base) that applies its operator to the
tables in the folder `base`.
"""
