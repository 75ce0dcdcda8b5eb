"""Holdfast: player-retention analytics on Spark.

Packages, from the lowest layer to the highest:

- ``functions``: column expressions and the business rules they implement
- ``sources``: reading and writing tables, documents and scratch data
- ``operators``: DataFrame-to-DataFrame transformations
- ``models``: training, persistence, scoring and inspection of the churn classifiers
- ``plans`` and ``streaming``: jobs that read from input paths and publish to output folders
- ``queries``: predefined queries over a folder of the standard tables
"""

__version__ = "0.1.0"
