"""Keyed DataFrame operators: activity aggregates, horizons, ranks, labels,
profiles, selection, ensembles and evaluation."""
