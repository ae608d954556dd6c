"""Preparing text corpora for language-model training.

One module per job, each a Spark operator over a table of documents or vectors. The functions in
``brewline.llm.queries`` apply them to the tables of a folder with their production settings.
"""
