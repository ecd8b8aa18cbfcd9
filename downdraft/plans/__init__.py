"""Skew-resistant execution strategies that keep task size independent of any single symbol or file."""
