"""Operators that turn raw documents, pages and vectors into training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.  Nothing else in the library imports this
package.
"""
