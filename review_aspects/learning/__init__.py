"""Machine learning models for reviews, films and words.

Spark aggregates statistics over the full dataset. Only fitted parameters are collected to the
driver, and their size depends on the model rather than the data volume.
"""
