"""Jobs that turn a table of documents into training data: each module holds one operation."""
