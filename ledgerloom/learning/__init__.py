"""Models trained on the ledger as an alternative to fixed keyword lists and thresholds."""
