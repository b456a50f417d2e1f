"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents or web pages;
``queries`` applies them to a folder of tables. Rules that hold for all:

* a null text reads as an empty one; other columns may be null;
* a column that an operator adds replaces an input column of the same name,
  and every other input column passes through;
* an empty table gives an empty result with the same columns.
"""
