"""DataFrame transformations. They never modify tables; writes are handled by the jobs in ``cuadre.plans``."""
