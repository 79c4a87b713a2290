"""Batch jobs, organised by subject area.

Each job has two entry points: a transformation that takes and returns DataFrames, and
``run_<job>``, which applies it to the source tables at a given location. Where the result can be
expressed in SQL, an adjacent ``<job>.sql`` is the naive reference query the job is tested against.
"""
