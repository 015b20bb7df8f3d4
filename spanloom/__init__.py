"""Extract and store stand-off annotations on Spark, and query the relations between their spans."""
