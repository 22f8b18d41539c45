"""landledger: property-sale market statistics on Spark.

The library turns a register of residential property sales (and the monthly
change files that update it) into market statistics: summaries by property
type and tenure, county, district and postcode rankings, monthly trends,
new-build premiums, price distributions, outlier rates, data-quality profiles,
chart-ready datasets and exports.

Every job is a function of DataFrames built from Spark's own DataFrame and SQL
functions, so Catalyst plans it and executors run it; nothing row-sized passes
through the Python driver.
"""

__version__ = "0.1.0"
