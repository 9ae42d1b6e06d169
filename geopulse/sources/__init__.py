"""Where data comes from and goes to: tables, topics and files."""
