"""Declarative accounting data model: entities, child tables, keys and relations."""
