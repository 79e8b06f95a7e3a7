"""Output storage: append-only logs and keyed stores under a single workspace folder."""
