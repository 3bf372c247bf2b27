"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. Unless documented otherwise, null text is treated as empty, each input
row produces one output row, duplicate rows get identical results, empty input produces empty output, and an output
column overwrites an input column of the same name.
"""
