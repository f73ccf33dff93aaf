"""Jobs that write the lake's tables: ingest, upsert, curate and fetch."""
