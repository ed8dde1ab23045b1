SELECT * FROM level_companies
