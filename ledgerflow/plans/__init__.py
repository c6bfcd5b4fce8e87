"""Batch jobs. Every public function takes ``(spark, base_dir, ...)`` where ``base_dir`` is the
folder holding the stored tables, and returns a DataFrame; writers live beside them."""
