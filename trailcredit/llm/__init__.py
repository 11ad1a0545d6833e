"""Operators that turn a table of documents into training data for language
models. Every operator takes and returns DataFrames; a thin function
``(spark, root) -> DataFrame`` beside it applies it to the ``documents`` table
of a folder with its production parameters."""
