"""Analysis jobs: each public function takes ``(spark, data_dir)`` and returns a
DataFrame, composing the operators over the tables of that folder."""
