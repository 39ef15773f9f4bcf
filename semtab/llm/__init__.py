"""Operations for preparing language-model training text, one module per operation.

Each module holds a general operator over DataFrames and, below it, a ready-made
job ``(spark, folder) -> DataFrame`` over the tables ``documents``, ``benchmark``,
``labels`` and ``pages``.
"""
