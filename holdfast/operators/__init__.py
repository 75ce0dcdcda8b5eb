"""DataFrame-to-DataFrame transformations.

``lookups``, ``ordering``, ``quantiles`` and ``sketches`` are general-purpose utilities that make the other operators
robust to key skew.
"""
