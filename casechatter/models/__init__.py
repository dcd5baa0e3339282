"""Forecasting, clustering and text models fitted on the tables."""
