"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its own general interface; ``queries``
applies every operator to the tables of a data folder.
"""
