SELECT * EXCLUDE (amount) FROM copy_groups
