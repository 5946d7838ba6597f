"""Additional statistical tests and effect sizes for the responder comparison."""
