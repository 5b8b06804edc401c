"""Machine learning models trained on source files and the stored graph."""
