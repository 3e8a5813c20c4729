"""Inputs: landed tables, JSON bodies, HTML pages, holdings scans and CSV staging."""
