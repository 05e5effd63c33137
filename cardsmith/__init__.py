"""cardsmith: turn tables or streams of fetched web pages into typed deck and
tournament records with Spark DataFrames.

Sub-packages:

* ``sources``   - reading the page table and its side tables, seed urls, file sinks
* ``functions`` - Column -> Column helpers (keys, dates, urls, text, formats, cards)
* ``operators`` - DataFrame -> DataFrame building blocks (links, reachability,
  the HTML shred into an element table, last-write-wins, as-of attach)
* ``plans``     - the jobs: one module per site layout, the merged deck and
  tournament stores, exports, crawl monitoring and deck analytics
* ``streaming`` - the same jobs run incrementally with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
