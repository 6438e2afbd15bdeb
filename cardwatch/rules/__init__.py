"""The fraud rules and the report that combines them, as pure DataFrame functions."""
