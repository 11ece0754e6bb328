"""Text-corpus operators for preparing language-model training data.

Each module holds one operator that takes DataFrames and keyword parameters.
``aurum.llm.jobs`` applies them to the stored tables of a folder.
"""
