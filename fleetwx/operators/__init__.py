"""DataFrame-to-DataFrame operators: staging, join, marts, quality and ingestion."""
