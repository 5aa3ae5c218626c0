"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Unless documented otherwise, each operator:

* returns one row per input row, including duplicates, and no rows for empty input;
* processes every text in full, without truncation;
* preserves null ids and places no constraints on columns it does not use;
* overwrites any input column that has the same name as an output column.
"""
