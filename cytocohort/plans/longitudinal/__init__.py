"""Longitudinal analyses of patients across study days."""
