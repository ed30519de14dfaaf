"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents with an integer key and a text
column, reads only those two columns (so extra columns, whatever their names,
do no harm) and returns the key with its own results. A null text counts as an
empty one. ``queries`` applies each operator to the tables of one folder.
"""
