"""Preparing text corpora for training language models, as Spark jobs.

One module per operator.  Each works on a DataFrame with an id and a text
column, keeps whole texts whole, and says in its docstring what it does with
NULLs, empty texts and repeated rows.  ``jobs`` holds ready-made jobs over a
folder of corpus tables.
"""
