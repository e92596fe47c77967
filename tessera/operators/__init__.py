"""DataFrame → DataFrame operators.

``similarity`` and ``rating_stats`` work on ratings, ``graph`` and
``traversal`` on adjacency lines and edges, ``weblogs`` on access-log lines
(batch or streaming), ``regression`` on labelled rows with Spark ML.
"""
