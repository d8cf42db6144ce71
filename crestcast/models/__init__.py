"""Classifiers that predict the peak hour of a day from its features."""
