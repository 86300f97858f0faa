"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that runs
it over the tables under a folder. Nothing else in the library imports this
package.
"""
