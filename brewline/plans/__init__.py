"""Layer builders: pure DataFrame functions for the bronze, silver and gold tables."""
