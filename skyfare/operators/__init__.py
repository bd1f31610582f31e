"""Table transforms: pure DataFrame -> DataFrame functions for every layer and report."""
