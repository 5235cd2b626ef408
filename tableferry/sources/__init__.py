"""Sources other than plain tables: SQLite files, dictionary records, load files and raw text."""
