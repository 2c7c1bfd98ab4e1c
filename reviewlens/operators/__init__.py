"""DataFrame-to-DataFrame transformations.

Most are lazy. Those that must first scan the data, to find hot keys, cut points or a
vocabulary, run Spark jobs when called and note this in their docstrings.
"""
