SELECT * FROM delivered_postings
