"""Relational operators of the hotel analytics jobs (DataFrame in, DataFrame out)."""
