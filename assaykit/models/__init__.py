"""Models trained on historical assessments and ledgers."""
