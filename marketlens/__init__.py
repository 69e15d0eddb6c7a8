"""marketlens: Spark-native analytics for online-marketplace order data.

The package turns the raw exports of a marketplace (orders, customers, items,
payments, reviews, products, sellers, geolocation samples and a category
lookup) into an order-item-review fact table, customer and order marts, and a
set of business analyses and statistical tests, all expressed as DataFrame
plans that Spark distributes.

Layout:
  sources/    fixed schemas, raw-table readers, atomic table writers
  functions/  column expressions (timestamp parsing, zip keys, rounding,
              Student-t helpers)
  operators/  DataFrame -> DataFrame building blocks (cleaning, joins,
              aggregates, quantiles, histograms, profiling, statistics,
              segmentation, business analyses)
  plans/      end-to-end jobs taking (spark, data_dir): fact table build,
              marts, analyses, statistics, profiles, exports
  streaming/  Structured Streaming jobs for continuously arriving rows
"""

__version__ = "0.1.0"
