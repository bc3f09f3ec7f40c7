"""Operators for preparing language-model training text: one module per job.

Nothing outside this subpackage imports it. Documents are tables with ``doc_id`` (integer)
and ``text``; other columns are ignored unless a module says so. In every module a null
text counts as empty, and rows without a ``doc_id`` are left out because results are keyed
by it.
"""
