"""callpulse: customer-support call analytics on Spark.

The library loads customer profiles, purchases and call transcripts, labels every
call with a sentiment and a support category, rolls calls and spend up into one
row per calling customer, evaluates named business metrics, keeps derived tables
fresh from change feeds and streams, and runs data checks. Every job is a Spark
DataFrame plan; nothing is collected to the driver.

Sub-packages:

* ``callpulse.sources``   -- table schemas, Parquet and CSV readers/writers, staged CSV parsing
* ``callpulse.functions`` -- column expressions: text labelling, scores, exact rounding
* ``callpulse.operators`` -- DataFrame-to-DataFrame building blocks
* ``callpulse.plans``     -- named jobs taking ``(spark, data_dir)`` and returning a DataFrame
* ``callpulse.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
