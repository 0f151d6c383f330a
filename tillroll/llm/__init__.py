"""Preparation of text corpora and embeddings for model training.

Each module holds one operator that takes and returns DataFrames; `jobs` runs
them over a folder of tables.  Nothing else in the library imports this
package.
"""
