"""Training-data operators: language, quality, deduplication, decontamination, mixing and formatting.

Every operator is a function over DataFrames in its own module; ``queries``
applies each to the standard tables of a folder.
"""
