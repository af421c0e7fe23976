"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, encoding.

Every operator takes a DataFrame with an id column ``doc_id`` and a text column
``text`` and works on whole texts. Other columns are ignored, so their names
never clash. Unless an operator says otherwise, a null text counts as empty.
"""
