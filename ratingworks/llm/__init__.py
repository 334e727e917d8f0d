"""Preparing text for language-model training: filters, duplicate removal, mixing and token files.

Every operator takes and returns DataFrames; :mod:`ratingworks.llm.jobs` applies them
to the tables of one data folder.
"""
