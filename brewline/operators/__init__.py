"""Composable DataFrame operators: shaping, dedup, integrity, profiling and checks."""
