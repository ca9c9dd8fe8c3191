"""pitchside: football results and news analytics as Spark DataFrame jobs.

Layers:
    sources    typed table readers, landed-feed parsers and versioned table sinks
    functions  column expressions shared by the operators (time parsing, label
               maps, Elo and Poisson arithmetic, forecast losses, hashed draws)
    operators  DataFrame -> DataFrame building blocks (cleaning, attribution,
               standings and form windows, ratings, models, projection,
               evaluation, data-quality checks, report views)
    plans      named jobs taking (spark, data_dir) that read the landed tables,
               run operators, write results to the warehouse and return them
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
