"""Preparing text and vectors for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of Parquet tables with production parameters.
"""
