"""Input readers (tables, text lines, zip archives) and output writers."""
