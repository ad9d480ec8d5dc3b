"""Operations that prepare text corpora for language-model training.

Each module holds one operation: a general function over DataFrames, and a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.  Nothing
outside this subpackage depends on it.
"""
