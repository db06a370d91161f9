"""Operators for preparing language-model training text.

Every operator takes and returns DataFrames.  Text-heavy work runs in
``mapInArrow`` functions over whole Arrow batches with numpy, so no Python code
runs per character or per word; Spark does all partitioning, shuffling and joining.
"""
