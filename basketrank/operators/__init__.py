"""DataFrame-in, DataFrame-out building blocks.

``ratings`` (valid events, counts, product maximum, rating), ``segments``
(families, slices, profiles), ``ids`` (dense surrogate ids), ``recommend``
(ALS fits and lists), ``topk`` (exact blocked scoring), ``documents``
(keeping published documents) and ``ordering`` (distributed prefix sums).
"""
