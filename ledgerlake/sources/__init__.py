"""Reading landed tables, resolving the landing area and scanning statement CSV text."""
