"""Text corpus preprocessing for language model training.

Most operators take a DataFrame with a ``text`` column and return the same rows with additional
columns. Output columns overwrite input columns of the same name; all other columns pass through.
Null text is treated as empty, duplicate rows are preserved, and empty input yields empty output.
"""
