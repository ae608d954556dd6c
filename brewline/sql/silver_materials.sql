SELECT * FROM materials
