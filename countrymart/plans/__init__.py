"""Jobs that build and maintain the warehouse: staging, full loads and incremental merges."""
