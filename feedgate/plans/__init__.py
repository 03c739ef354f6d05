"""The queries: one function per job, taking a session and the folder
holding the feed tables, returning a DataFrame."""
