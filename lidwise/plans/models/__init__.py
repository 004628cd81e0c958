"""Curve fitting and machine learning models for closures and fluxes."""
