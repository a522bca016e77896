"""Training-data preparation on Spark: near-duplicate removal, filtering,
scrubbing, token counts and packing for a large text corpus.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each one to the corpus tables of a folder.
"""
