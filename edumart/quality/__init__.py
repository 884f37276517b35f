"""Source table audits and load reconciliation."""
