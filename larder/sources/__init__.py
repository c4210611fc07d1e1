"""Reading and writing the catalogue's tables, text files and JSON records."""
