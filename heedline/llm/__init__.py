"""Cleaning and mixing of text corpora for language-model training.

Every operator takes a DataFrame of documents (an id column and a text column,
whatever else it holds) and runs as Spark jobs over the whole of it.  A text
that is NULL counts as empty.  ``queries`` applies the operators to the tables
of a folder; ``corpus_pipeline.py`` at the top of the repository chains them.
"""
