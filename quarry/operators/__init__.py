"""Batch operators: DataFrame -> DataFrame functions over messages, readings, CSV lines, pages and the catalog."""
