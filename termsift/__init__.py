"""termsift: text features from category-labelled reviews, built on Spark DataFrames.

The library turns review records into word tokens, TF-IDF postings and an
inverted index, scores every category's terms with a chi-square statistic,
merges each category's best terms into a dictionary and builds sparse
document vectors over the full or the selected vocabulary.

Sub-packages:

- ``functions``  column expressions (tokens, keys, weights, scores, text layout)
- ``sources``    readers and writers (reviews, feed lines, stop list, index, text files)
- ``operators``  DataFrame -> DataFrame steps (tokens, TF-IDF, selection, vectors, ...)
- ``plans``      whole jobs over a folder of input tables, one function per job
- ``streaming``  Structured Streaming jobs over the landing feed
"""

__version__ = "0.1.0"
