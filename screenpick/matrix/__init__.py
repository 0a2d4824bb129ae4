"""Sparse matrix products as Spark jobs.

Co-occurrence and scoring are matrix products. Implemented as a join and aggregation, they would shuffle one
row per multiplication, which is hundreds of rows per rating. Instead, Spark partitions the inputs into tiles
of bounded size, NumPy multiplies within each tile, and tasks emit only sums and top-k results.
"""
