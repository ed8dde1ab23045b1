SELECT * FROM delivered_skills
