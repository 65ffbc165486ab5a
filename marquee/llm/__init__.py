"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames of documents, pages or chat
turns.  The jobs that apply them to a folder of tables are in
:mod:`marquee.llm.jobs`.
"""
