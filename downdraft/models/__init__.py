"""Classifiers and regressors. Training runs on the cluster; only aggregates and weights are collected."""
