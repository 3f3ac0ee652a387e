"""Render and write one HTML report and one CSV file per assessment on the executors."""
