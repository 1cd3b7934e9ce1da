"""strata: a Spark-native bronze / silver / gold warehouse for CRM and ERP extracts.

The package turns raw, messy operational extracts into a typed bronze layer,
cleans them into a silver layer (deduplication, code standardisation, key and
date repair, measure reconciliation, version history) and publishes a gold
star schema (customer and product dimensions around a sales fact), with
data-quality checks and reports that run on any layer.

Layout:

- ``functions``: column expressions (normalised keys, code lists, date and
  measure repair) that stay inside Spark's generated code.
- ``operators``: reusable DataFrame -> DataFrame steps (cleansing, history,
  dimensional modelling, joins, ranking, quality checks).
- ``sources``: reading declared-schema tables, CSV extracts and delivered
  lines, and the warehouse storage with staged, validated table swaps.
- ``plans``: the warehouse itself, composed from operators: silver tables,
  gold star schema, quality checks, reports and reconciliations.
- ``streaming``: Structured Streaming ingestion of delivered files.
- ``jobs``: runnable jobs that take ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
