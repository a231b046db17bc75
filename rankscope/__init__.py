"""rankscope: search-visibility analytics for marketplace listings on Spark.

Landed search result pages become a history of where tracked brands' product
cards rank and what they cost; reports summarize that history by hour, day,
brand and product. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
