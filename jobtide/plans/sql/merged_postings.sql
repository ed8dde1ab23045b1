SELECT * FROM overlaid_postings
