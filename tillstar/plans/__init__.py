"""End-to-end pipelines that load the sources into staging files, tables and the star schema."""
