"""Importers for exported and manually maintained workbooks. All dropped files are processed at once as rows of cells."""
