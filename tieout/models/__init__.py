"""Models trained on accounting data and analyst decisions."""
