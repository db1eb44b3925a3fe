"""Preparation of text corpora for training language models.

Every module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to whole tables.  Texts may be null (read as empty) and
any column may hold nulls; operators read only the columns they name, so extra
columns never clash with theirs.
"""
