"""Machine learning models trained on vessel movement data."""
