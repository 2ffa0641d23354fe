"""Operators that turn a text corpus into training data for language models.

All operators follow the same conventions. Input is read from the ``text`` column and is never truncated;
null text is treated as an empty string. Unless documented otherwise, an operator returns every input
row, including duplicates, with its output columns added. Output columns overwrite input columns of the
same name, all other columns pass through, and empty input produces empty output.
"""
