"""Writers: topics, rolling text archives, relational tables, console."""
