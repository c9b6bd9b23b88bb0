"""Reading stored tables and landed feed documents, and writing exports."""
