"""Compositions of operators into jobs: acquisition runs, loads, and reports over a table folder."""
