SELECT id, name FROM catalogue
