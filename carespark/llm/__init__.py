"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a long ``doc_id`` and a string ``text``. Unless documented otherwise, null
text is treated as empty, a null id is treated as a regular id, texts are never truncated, and empty input
produces empty output. Other columns never affect the result; when they are passed through, an output
column replaces any input column of the same name.
"""
