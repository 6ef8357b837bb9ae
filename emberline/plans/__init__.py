"""Pipelines that compose the operators: loads, calendar, marts, run history and jobs."""
