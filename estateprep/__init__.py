"""Spark-native preparation of property listings for price models.

Reads raw listings, grocery-store locations and postal-code centroids;
parses and cleans prices, dates and postal codes; flags listings that
share a postal code with a store and attaches coordinates; fills invalid
prices and missing lot sizes from medians; splits reproducibly into train
and test; scales features with statistics fitted on train; and writes
model-ready CSV. See the README for the list of jobs.
"""

__version__ = "0.1.0"
