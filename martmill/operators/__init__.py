"""DataFrame operators that stay distributed when tables are large and keys are skewed."""
