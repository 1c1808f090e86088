"""Golf results jobs: each builder is a lazy DataFrame transform, and each job function
``name(spark, root)`` reads the tables under ``root`` and returns its result."""
