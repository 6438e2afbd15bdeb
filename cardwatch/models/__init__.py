"""Machine learning and statistical models that complement the fixed fraud rules."""
