"""Restartable streaming queries that update stored tables as files arrive.

Late data is always accepted, so there are no event-time watermarks. State that grows with the
data is stored in the target tables rather than in executor memory, and every sink is idempotent.
"""
