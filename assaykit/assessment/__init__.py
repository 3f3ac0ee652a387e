"""Assessment analytics: conform, triage, rank, reconcile and compare scored controls."""
