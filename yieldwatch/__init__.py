"""Spark jobs that watch the yield of a portfolio of ad-funded websites.

The library reads raw revenue, cost, ad-request and visitor tables, and answers
daily questions about them: which sites spend money while earning almost
nothing, how ad requests spread over sites, how many visitors each site had,
how requests compare with visitors, and what the warehouse holds.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes date filters into the
Parquet scans and plans the shuffles.
"""

__version__ = "0.1.0"
