"""Churn models: stratified split, fitted encoders, forest and boosted trees, metrics, scoring, attributions."""
