"""Classifiers trained from settings, their preparation stages, saving and scoring."""
