"""Cuadre: builds a validated relational warehouse from the landed responses of an accounting API."""

__version__ = "0.1.0"
