"""Reusable table operators: cleaning, keyed selection, reshaping, ranking, quantiles."""
