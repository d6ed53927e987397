"""Exact substring deduplication using a sparse suffix array or sparse suffix trees.

Indexing every suffix would shuffle about 100 times the corpus size. Instead, each window of the
minimum repeat length selects an *anchor* (its minimizer: the short substring with the lowest hash),
and only suffixes that start at an anchor are indexed. Identical windows select the same anchor, so
no repeat is missed (Schleimer, Wilkerson and Aiken, 2003). Each suffix is shuffled as a *fragment*:
it is truncated at the end of its last window and includes the preceding text from the start of its
first window. Repeats are detected by comparing the text itself.
"""
