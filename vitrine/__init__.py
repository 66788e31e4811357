"""vitrine: a PySpark retail warehouse with product and document retrieval.

The library turns raw shop snapshots (users, products, orders, order lines,
behaviour events), a product change feed, vector stores and document imports
into conformed facts and dimensions, daily summaries, marts, recommendations,
search results and data-quality metrics.  Every job is a plain
``DataFrame -> DataFrame`` function; the modules that write are
``vitrine.sources.sinks``, ``vitrine.plans.refresh`` and ``vitrine.streaming``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
