"""End-to-end jobs. Each reads a folder holding one Parquet file per table
(``web_events``, ``path_exports``, ``channel_rules``) and returns a
DataFrame; jobs that store results take or derive their target folders."""
