"""loopwise: Spark jobs for continuously retrained tabular regression models.

The library prepares and splits a demand table, profiles it, infers a data
contract and checks new data against it, fits feature transforms on training
rows and replays them elsewhere, trains and scores a feed-forward regressor,
evaluates it by slice and gates and promotes models through a Parquet-backed
registry.  Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
