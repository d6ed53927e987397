"""Analyses beyond the gold table, implemented as transformations of cleaned DataFrames.

``drug_studies`` is always unique on (``drug_name``, ``study_id``). Facts are aggregated per study
before they are joined to the study's drugs.
"""
