"""Preparation of language-model training text as Spark jobs.

Each module holds one operation as a general function over DataFrames, and
the job that applies it to a folder of tables with production parameters.
"""
