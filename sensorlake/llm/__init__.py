"""Operators that prepare text corpora for training language models.

Every operator is a function of DataFrames.  Nothing else in the library imports this
package.  ``queries`` holds ready-made queries over a folder of tables.
"""
