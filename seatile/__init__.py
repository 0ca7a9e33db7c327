"""seatile: match point observations, such as fishing hauls, to gridded ocean data on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``seatile.sources``    reading the input tables and files, writing results
* ``seatile.functions``  column expressions (text decoding, UTC handling, file names, the metric)
* ``seatile.operators``  the table operators (cleaning, grid, nearest tile, regions, time, cubes, extraction)
* ``seatile.plans``      composite jobs built from the operators, including the writers
* ``seatile.streaming``  the incremental tile-day job over a stream of haul lines
* ``seatile.jobs``       one function per named query, taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
