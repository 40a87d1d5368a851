SELECT * FROM $updated_fact
