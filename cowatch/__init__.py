"""cowatch: co-watch and co-purchase rule mining as Spark DataFrame jobs.

Given an item catalog and a log of user-item interactions, the library
selects a cohort, builds baskets, counts item and pair support, derives
association rules by confidence and ranks, labels and exports them.  Every
step is a function from DataFrames to DataFrames, so a whole job is one lazy
plan that Catalyst optimises and Spark distributes.
"""

__version__ = "0.1.0"
