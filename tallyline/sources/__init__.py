"""Readers for tables, report folders, sheets and the other import formats."""
