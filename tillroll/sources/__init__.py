"""Reading and writing the tables: delimited text, folders, batch loads, views."""
