"""Reading the census tables and raw uploads; views, external tables and shared folders."""
