"""Job posting recommenders. All avoid a cross join of users and postings, so cost scales with input size."""
