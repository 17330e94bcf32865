"""Readers for rule files, search extracts, workbooks, metamodels and templates.

Each reader takes a DataFrame with one row per file, so the files can come from a table or, through
:mod:`lineweave.sources.folders`, from a folder. A corrupt file never fails a read: it is listed
in the reader's ``quarantine`` with a reason.
"""
