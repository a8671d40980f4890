"""Whole loads: warehouse layout, set-based rebuild, incremental and full refreshes."""
