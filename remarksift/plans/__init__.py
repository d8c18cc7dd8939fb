"""End-to-end jobs. Each public function takes a SparkSession and the folder that
holds the input tables, and returns the job's result as a DataFrame."""
