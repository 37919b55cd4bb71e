"""Jobs that turn a raw text corpus into training data.

Every operator takes DataFrames and plain parameters and returns a DataFrame
with fixed columns, so extra columns of the input never clash with its own.
``queries`` applies each operator with production settings to the tables of a
folder.
"""
