SELECT * FROM standing_votes
