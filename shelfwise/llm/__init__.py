"""Operators that prepare text and embeddings as training data.

Each module holds one operator that takes DataFrames and returns DataFrames;
``jobs`` applies them to a folder of tables.  Texts are handled as UTF-8 bytes
in Arrow batches, so the per-character work is done by numpy inside the tasks.
"""
