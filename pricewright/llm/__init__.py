"""Prepare text corpora for language-model training: cleaning, deduplication, scoring, mixing and sharding.

Operators take a DataFrame of documents (`doc_id`, `text`, plus `source` for mixing) or web pages
(`url`, `html`). Unless documented otherwise, they preserve all input rows and columns and add their output
columns, overwriting any with the same name. Nothing else in the library depends on this package.
"""
