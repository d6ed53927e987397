"""DataFrame transformations that build the gold table from raw registry tables.

Study-level attributes are computed once per study and kept in narrow tables. These are joined to
the drug rows in a single join, and the result is aggregated to one row per drug.
"""
