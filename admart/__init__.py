"""admart: a Spark-native lakehouse for advertising data.

Raw advertiser, campaign and daily performance feeds are landed with lineage
(bronze), typed, deduplicated and validated (silver), and turned into a star
schema with exact marketing KPIs, lifecycle states, history and summary marts
(gold). Every step is a DataFrame transformation that Catalyst can optimise.

Subpackages:
    functions  Column-level building blocks: lenient typing, exact KPI ratios,
               lifecycle rules, date spines.
    sources    Table schemas, the lake (Parquet folders) and the warehouse mirror.
    operators  DataFrame-level operators: dedup, cleaning, marts, history,
               incremental loads, table upkeep, data-quality checks, reports.
    plans      Jobs over a folder of input tables, composed from the operators.
    streaming  Structured Streaming versions of landing and silver upkeep.
"""

__version__ = "0.1.0"
