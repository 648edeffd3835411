"""Batch jobs. Each takes a session and the folder of landed tables, and returns a DataFrame.

A job that stores tables or models also takes ``out_dir``; without it, it uses a new folder in the
session's shared folder. A ``.sql`` file beside a job states the same result in plain DuckDB SQL.
"""
