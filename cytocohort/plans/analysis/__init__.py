"""The standard analysis of a store: frequencies, cohorts and the responder comparison."""
