"""Operations on text corpora: near duplicates, quality, toxicity, tokens, archives, packing.

Operators take DataFrames and return DataFrames. Functions named for a job take
``(spark, root)``, where ``root`` is a folder of ``<table>.parquet`` tables, and
apply an operator with its production settings to a whole table.
"""
