"""Jobs: operators composed over the stored tables, with their writes and gates."""
