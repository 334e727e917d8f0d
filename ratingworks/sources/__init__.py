"""Readers and validators for the raw inputs.

* ``catalogue``: the ``movieId::title::genres`` movie catalogue lines.
* ``landed``: rating records already landed as typed rows.
* ``deliveries``: new rating files delivered as ``userId::movieId::rating::timestamp`` text.
* ``text``: readers for the same formats stored as plain text files.
"""
