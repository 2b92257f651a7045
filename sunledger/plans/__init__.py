"""End-to-end loads that combine operators and write their results to a store."""
