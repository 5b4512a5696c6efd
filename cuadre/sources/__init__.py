"""Readers and writers for landed responses, exported tables, warehouse layers and scratch space."""
