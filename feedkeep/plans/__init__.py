"""Analytical plans over cleaned feeds. Each takes DataFrames of current rows
(see :class:`feedkeep.sources.LandingTables`) and returns a DataFrame."""
