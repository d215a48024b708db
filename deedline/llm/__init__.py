"""Preparing text corpora for language-model training: filters, deduplication, mixing, packing.

Each module holds one operator over DataFrames; `deedline.llm.queries` applies
them to a folder of Parquet tables.
"""
