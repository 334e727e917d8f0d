"""Structured Streaming jobs over landed rating files and delivered rating files.

Every job reads a folder of files as a stream with a declared schema, keeps its
progress in a checkpoint folder, and writes each micro-batch into its own
``batch_id=<n>`` partition of an output table with overwrite.  A micro-batch
that is replayed after a stop therefore replaces its own earlier output, and
the output holds every batch exactly once.  Readers such as
:func:`ratingworks.streaming.landed.current_clean_ratings` turn that change log into
the current table.
"""
