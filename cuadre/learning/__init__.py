"""Predictive models trained on the business documents.

Per-client, per-contact and per-word parameters grow with the data, so they are stored in DataFrames
and joined back; only the few global coefficients are held in a model object.
"""
