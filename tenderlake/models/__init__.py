"""Fitted models: spending tiers, regressions, forecasts, propensities, clusters, recommendations and offers."""
