"""Operators that turn raw documents, web pages and chats into training data.

Each module holds one operator over DataFrames; `queries` applies each of
them to the tables of a folder.
"""
