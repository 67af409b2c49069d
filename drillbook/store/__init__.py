"""Bulk operations on the versioned key-value serving store, modeled as a table of cells.

A *cell* is identified by store table, row key, column family and qualifier, and holds versioned string values.
"""
