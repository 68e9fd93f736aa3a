SELECT * FROM category_slots
