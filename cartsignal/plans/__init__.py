"""Feature datasets, models and runnable jobs built from the operators."""
