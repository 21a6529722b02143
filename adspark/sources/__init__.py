"""Sources: landed tables, insight pages and the paging API reader."""
