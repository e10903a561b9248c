"""Jobs from the raw tables to results: each public function takes a SparkSession and
the folder holding the tables, reads what it needs, and returns a DataFrame."""
