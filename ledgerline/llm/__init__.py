"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a ``documents`` table (doc_id, text, ...) or a
table named in its docstring; ``ledgerline.llm.queries`` applies them to a data
folder. Executors import this package, so ship it with the job (``--py-files``).
"""
