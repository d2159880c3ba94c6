"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, tokenize, pack, shard and search documents. They take and return
DataFrames, and write intermediate results to the directory set by ``spark.checkpoint.dir``. Nothing
else in the library imports this package.
"""
