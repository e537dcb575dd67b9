"""Analyses beyond the standard reports: OLAP views, statistics, time series and estimates."""
