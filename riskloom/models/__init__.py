"""Risk classifiers: trained with MLlib, stored as plain tables and applied to any DataFrame."""
