"""Reading and writing tables: landed pages, JSON snapshots and CSV tables."""
