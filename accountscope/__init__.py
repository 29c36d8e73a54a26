"""accountscope: customer analytics for subscription businesses on Apache Spark.

The library turns a CRM star schema (accounts, billing, usage, engagement and
three dimensions) into a per-customer feature table, trains churn, revenue and
segmentation models with Spark MLlib, fuses their outputs into ranked account
profiles, and audits the dollar figures quoted in generated account briefings.

Sub-packages:

* ``sources``   - declared schemas, table readers with file order, writers.
* ``functions`` - column expressions (ratios, bands, rounding, parsing).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming scoring of request streams.
"""

__version__ = "0.1.0"
