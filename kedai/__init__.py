"""kedai: restaurant sales ELT on Spark.

Loads order, menu-price and promotion tables, reports and quarantines data-quality
problems, cleans and deduplicates them, upserts them into versioned staging tables,
prices every order line with as-of and date-range joins, and publishes daily, weekly
and monthly revenue, discount and profit marts. A second flow imputes medians in a
passenger table. Every step is a DataFrame -> DataFrame function; see README.md.
"""

__all__ = ["schemas", "session"]
