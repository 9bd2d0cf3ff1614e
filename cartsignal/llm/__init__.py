"""Preparing text for language-model training, as Spark jobs.

Near-duplicate removal, benchmark decontamination, quality, toxicity, language and
language-model scores, source mixing, sharding, token statistics and vector search.
Each module holds one operator on DataFrames; `jobs` applies them to a folder of tables.
"""
