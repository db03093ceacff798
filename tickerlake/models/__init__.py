"""Estimators for one ticker's bars, small enough to fit by the thousand inside tasks."""
