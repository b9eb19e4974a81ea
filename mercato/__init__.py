"""mercato: ecommerce and marketing analytics as Spark DataFrame operators.

The package turns raw clickstream, storefront, advertising and CRM feeds into
analysis-ready dimensions and facts. Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark built-in expressions, so
Catalyst plans the whole chain and the work scales with the cluster.

Layout:

- ``sources``: declared schemas, readers, version filters, sinks and audit rows.
- ``functions``: reusable column expressions (keys, URLs, dates, safe division).
- ``operators``: the transformations, grouped by domain.
- ``plans``: end-to-end jobs that read raw tables from a folder and return one
  published table each.
- ``streaming``: Structured Streaming forms of ingestion and sessionization.
"""

__version__ = "0.1.0"
