"""End-to-end jobs. Each job function takes (spark, base_dir), where base_dir holds
the raw tables as `<name>.parquet`, runs one piece of the feature, training or
scoring work as Spark jobs, and returns the resulting DataFrame."""
