"""sparkprep: table cleaning, data-quality repair and ML dataset preparation on Spark.

Every operator is a plain function from Spark DataFrames to Spark DataFrames, built
on Spark SQL expressions, window functions, joins and aggregates. Only small
statistics (quantiles, category lists, fitted weights) ever reach the Spark driver.
"""

__version__ = "0.1.0"
