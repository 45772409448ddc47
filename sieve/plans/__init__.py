"""Configurations of the operators: the trip layers, jobs and reports."""
