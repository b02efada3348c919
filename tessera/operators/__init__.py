"""``DataFrame -> DataFrame`` operators.

``text`` (tokens, counts, distinct lines, n-grams, tf-idf, folding),
``records`` (fixed-width and delimited line parsing with reject reasons),
``aggregates`` (keyed sums, maxima, postings, skipped counts, shares, sorts),
``joins`` (hot-key splitting for skewed joins), ``ordered`` (per-key ordered
work bucketed by time or offset), ``graph`` (adjacency, damped rank steps,
PageRank, components, traversal, HITS, dense matrices), ``sketches``
(distinct counts, quantiles, heavy hitters, near duplicates) and
``incremental`` (stored tables merged batch by batch).
"""
