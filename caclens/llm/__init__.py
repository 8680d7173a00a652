"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator over tables of texts, urls or vectors.  An
operator reads only the columns it is told to use, so further columns of any
name do no harm; a NULL text counts as an empty one, and an empty table gives
an empty result.
"""
