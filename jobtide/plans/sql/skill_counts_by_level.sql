SELECT * FROM level_items
