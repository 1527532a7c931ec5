"""labweave: clinical-laboratory analytics on Spark.

The package turns raw lab tables and landed API responses into cleaned,
enriched and audited tables, and computes workload, turnaround, critical
result, demographic and billing reports, all as DataFrame plans that Spark
partitions and shuffles.

Layout:
    functions/  column expressions (text, numbers, time)
    sources/    readers with declared schemas, JSON payload unwrapping, sinks
    operators/  reusable DataFrame operators (keys, aggregates, rules, DML)
    plans/      the reports and jobs, each a function of DataFrames
    streaming/  the keyed curated load fed by a stream
"""

__version__ = "0.1.0"
