"""Readers and writers.

``tables``      the Parquet tables (movies, ratings, csv_lines)
``text_lines``  text files as numbered lines; key/value split at the first tab
``sinks``       the ordered report text file and saved stage tables
"""
