"""Net demand against supply at a finer grain than the daily plan: material, plant, day, order."""
