"""The named jobs.  Each public function takes ``(spark, base_dir)``, reads the
raw tables of ``base_dir`` and returns a DataFrame."""
